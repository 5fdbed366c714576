"""Test trend and network reports with hand-computed cases on both sides of each threshold."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from driftwatch.plans import baselines, network, trends
from driftwatch.series import THROUGHPUT
from tests.compare import rows_of
from tests.rows import daily, entry, zone_pair_labels, sample, wide_sample


def test_cusum_alerts_above_threshold_then_resets_score(site):
    # The "drift" series scores 0.175 and 0.35, resets, then scores 0.175, 0.15 and 0.325.
    drifting = daily("drift", [100] * 7 + [120, 120, 120, 100, 120])
    falling = daily("fall", [100] * 7 + [130, 72], kind=THROUGHPUT)
    non_alerting = daily("just under", [100] * 7 + [127]) + daily(
        "seven days", [100] * 6 + [900]
    )
    site.deliver(raw_samples=drifting + falling + non_alerting)
    alerts_df = site.run(trends.cusum_drift_alerts)
    assert rows_of(alerts_df, "ip_type", F.day("day"), F.round("score", 9)) == [
        ("drift", 9, 0.35),
        ("drift", 12, 0.325),
        ("fall", 9, 0.255),
    ]


def test_ewma_breach_requires_eight_days_and_deviation_over_five_percent(site):
    cases = {
        "seventh": [100] * 6 + [200],
        "eighth": [100] * 7 + [200],
        "five percent": [100] * 7 + [105],
        "more": [100] * 7 + [106],
    }
    site.deliver(
        raw_samples=[
            row for name, values in cases.items() for row in daily(name, values)
        ]
    )
    breaches_df = site.run(trends.ewma_control_chart).filter("breach")
    assert rows_of(breaches_df, "ip_type", F.day("day"), F.round("level", 9)) == [
        ("eighth", 8, 120),
        ("more", 8, 101.2),
    ]


def test_level_shift_detection_breaks_ties_by_earliest_change_point(site):
    cases = {
        "tied": [10] * 3 + [20] * 3 + [30] * 3,
        "ten percent": [100] * 3 + [110] * 3,
        "better": [100] * 3 + [89] * 3,
        "five days": [10] * 3 + [90] * 2,
    }
    site.deliver(
        raw_samples=[
            row for name, values in cases.items() for row in daily(name, values)
        ]
    )
    shifts_df = site.run(trends.level_shift_detection)
    assert rows_of(
        shifts_df, "ip_type", F.day("shift_day"), "before_avg", "after_avg", "worse"
    ) == [
        ("better", 4, 100, 89, False),
        ("tied", 4, 10, 25, True),
        ("tied", 7, 20, 30, True),
    ]


def test_weekly_regression_requires_three_samples_per_week_and_change_over_five_percent(
    site,
):
    cases = {
        "worse": [100] * 3 + [106] * 3,
        "five percent": [100] * 3 + [105] * 3,
        "two after": [100] * 3 + [200] * 2,
        "noisy": [90, 100, 110, 114, 124, 134],
        "beyond the noise": [90, 100, 110, 115, 125, 135],
    }
    site.deliver(
        raw_samples=[
            row
            for name, values in cases.items()
            for row in daily(name, values, first_day=21)
        ]
    )
    regressions_df = site.run(trends.weekly_regressions)
    assert rows_of(regressions_df, "ip_type", "after_avg", F.round("t_score", 3)) == [
        ("beyond the noise", 125, 3.062),
        ("worse", 106, None),
    ]


def test_robust_alert_requires_five_samples_in_previous_ten_days(site):
    # The median is 100 and the median absolute deviation is 1, so the bounds are 100 +/- 4 * 1.4826.
    history = [98, 99, 100, 101, 102]
    cases = {
        "above": (20, 106.0),
        "within": (20, 105.9),
        "below": (20, 94.0),
        "four": (19, 200.0),
    }
    site.deliver(
        raw_samples=[
            row
            for name, (first_day, value) in cases.items()
            for row in daily(name, history, first_day) + daily(name, [value], 30)
        ]
    )
    alerts_df = site.run(trends.robust_alerts)
    assert rows_of(
        alerts_df, "ip_type", "side", "history_samples", "hist_median", "hist_mad"
    ) == [
        ("above", "above", 5, 100, 1),
        ("below", "below", 5, 100, 1),
    ]


def test_sigma_clipping_removes_outlier_from_eleven_values_but_not_ten(site):
    # Among n values, none can be more than (n - 1) / sqrt(n) standard deviations from the mean.
    cases = {
        "ten": [1] * 9 + [50],
        "eleven": [1] * 10 + [50],
        "twice": [1] * 10 + [50, 9000],
    }
    site.deliver(
        raw_samples=[
            row for name, values in cases.items() for row in daily(name, values)
        ]
    )
    baselines_df = site.run(baselines.sigma_clipped_baseline)
    assert rows_of(baselines_df, "ip_type", "removed", "rounds", "hist_avg") == [
        ("eleven", 1, 1, 1),
        ("ten", 0, 0, pytest.approx(5.9)),
        ("twice", 2, 2, 1),
    ]


def test_link_is_asymmetric_when_directions_differ_by_over_ten_percent(site):
    def make_bidirectional_samples(name: str, reverse_value: float) -> list[dict]:
        return [
            sample(
                f"{name} out", 10.0, labels=zone_pair_labels("a", "b", ip_type=name)
            ),
            sample(
                f"{name} back",
                reverse_value,
                labels=zone_pair_labels("b", "a", ip_type=name),
            ),
        ]

    one_way = make_bidirectional_samples("no value back", 0.0)
    site.deliver(
        raw_samples=make_bidirectional_samples("tenth", 11.0)
        + make_bidirectional_samples("more", 12.5)
        + one_way
    )
    asymmetry_df = site.run(network.direction_asymmetry)
    assert rows_of(asymmetry_df, "ip_type", "ratio", "asymmetric") == [
        ("more", 0.8, True),
        ("tenth", 10 / 11, False),
    ]


def test_setting_comparison_pairs_series_differing_in_exactly_one_setting(site):
    site.deliver(
        wide_samples=[
            wide_sample("small", 100.0, vm_1_mtu=900),
            wide_sample("large", 400.0, vm_1_mtu=1460),
            wide_sample("unset", 1.0, vm_1_mtu=None),
            wide_sample("two differences", 1.0, vm_1_mtu=8896, network_tier="public"),
        ]
    )
    comparison_df = site.run(network.setting_comparison)
    assert rows_of(
        comparison_df, "setting", "value_a", "value_b", "pairs", "median_ratio"
    ) == [("vm_1_mtu", "1460", "900", 1, 0.25)]


def test_provider_agreement_excludes_self_comparisons_and_wrong_units(site):
    shared_samples = [sample(f"shared {n}", 120.0) for n in range(3)]
    site.deliver(
        raw_samples=[
            *shared_samples,
            sample("ours", 100.0),
            sample("in micros", 1e5, unit="us"),
        ],
        provider_samples=[row | {"provider": "high"} for row in shared_samples],
    )
    agreement_df = site.run(network.provider_agreement)
    assert rows_of(agreement_df, "series_days", "median_ratio") == [(1, 1.2)]


def test_region_pair_matrix_interpolates_quantiles_of_deduplicated_samples(site):
    latencies = [sample(str(value), value) for value in (10.0, 20.0, 40.0, 40.0)]
    site.deliver(raw_samples=latencies + daily("other", [7], kind=THROUGHPUT))
    matrix_df = site.run(network.region_pair_matrix)
    columns = (
        "latency_samples",
        "latency_p50",
        F.round("latency_p95", 9),
        "throughput_p05",
    )
    assert rows_of(matrix_df, *columns) == [(0, None, None, 7), (3, 20, 38, None)]


def test_baseline_audit_flags_deviation_over_five_percent_from_ten_day_mean(site):
    stored_means = {
        "five percent": 105.0,
        "more": 105.5,
        "missing": float("nan"),
        "no samples": 100.0,
    }
    site.deliver(
        raw_samples=[
            row
            for name in ("five percent", "more", "missing")
            for row in daily(name, [900, 90] + [100] * 8 + [110, 900], first_day=17)
        ],
        historic_latency=[
            entry(ip_type=name, hist_avg=mean) for name, mean in stored_means.items()
        ],
    )
    audit_df = site.run(baselines.baseline_audit)
    assert set(rows_of(audit_df, "entry_date")) == {date(2024, 1, 28)}
    assert rows_of(audit_df, "ip_type", "samples", "status") == [
        ("five percent", 10, "ok"),
        ("missing", 10, "no_value"),
        ("more", 10, "off"),
        ("no samples", 0, "no_samples"),
    ]
