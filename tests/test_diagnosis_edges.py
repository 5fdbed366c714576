"""Boundary tests for degradation and alert history reports, with hand-computed expected values."""

from datetime import date

from pyspark.sql import functions as F

from driftwatch.plans import alert_history, alert_tables, diagnosis, learning
from tests.compare import rows_of
from tests.rows import (
    NOON,
    alert,
    entry,
    to_epoch_seconds,
    generic_alert,
    to_datetime,
    packed,
    sample,
)

DEGRADED, FINE = 150.0, 100.0


def test_suspect_run_requires_four_evaluated_samples_and_75_percent_degraded(site):
    runs = {"three of four": (3, 1), "three of three": (3, 0), "five of seven": (5, 2)}
    site.deliver(
        historic_latency=[entry()],
        raw_samples=[
            sample(f"{run} {n}", value, run_uri=run)
            for run, (degraded_count, healthy_count) in runs.items()
            for n, value in enumerate(
                [DEGRADED] * degraded_count + [FINE] * healthy_count
            )
        ]
        + [sample("unjudged", DEGRADED, "2024-01-27", run_uri="three of three")],
    )
    result_df = site.run(diagnosis.suspect_runs)
    assert rows_of(result_df, "samples", "judged", "degraded", "suspect") == [
        (4, 3, 3, False),
        (4, 4, 3, True),
        (7, 7, 5, False),
    ]


def test_label_is_reported_at_five_degraded_samples_and_lift_of_exactly_two(site):
    def make_labels(n: int) -> str:
        return packed(twice=str(n < 10), less=str(n < 11), four=str(n < 4))

    samples = [
        sample(str(n), DEGRADED if n < 5 else FINE, labels=make_labels(n))
        for n in range(20)
    ]
    site.deliver(historic_latency=[entry()], raw_samples=samples + samples[:4])
    result_df = site.run(diagnosis.degradation_by_label)
    assert rows_of(result_df, "label_key", "judged", "degraded", "lift") == [
        ("twice", 10, 5, 2)
    ]


def test_zone_incident_requires_at_least_three_and_half_of_series_degraded(site):
    slots = {"2024-01-29 05:59:59": (3, 3), "2024-01-29 06:00": (3, 4), NOON: (2, 0)}
    site.deliver(
        historic_latency=[entry(receiving_zone=f"elm-west1-{n}") for n in range(7)],
        raw_samples=[
            sample(
                f"{time} {n}",
                value,
                time,
                labels=packed(receiving_zone=f"elm-west1-{n}"),
            )
            for time, (degraded_count, healthy_count) in slots.items()
            for n, value in enumerate(
                [DEGRADED] * degraded_count + [FINE] * healthy_count
            )
        ],
    )
    result_df = site.run(diagnosis.zone_incidents)
    assert rows_of(
        result_df, "zone", F.hour("slot_start"), "judged_series", "degraded_series"
    ) == [("ash-east1-a", 0, 6, 3)]


def test_episode_requires_two_consecutive_degraded_samples(site):
    values = [150.0, 100.0, 150.0, None, 170.0, 105.0, 160.0, 150.0]
    site.deliver(
        historic_latency=[entry()],
        raw_samples=[
            sample(str(n), v, f"2024-01-29 0{n}:00") for n, v in enumerate(values)
        ],
    )
    result_df = site.run(diagnosis.degradation_episodes)
    assert rows_of(
        result_df, "first_sample_uri", "samples", "worst_value", F.hour("recovered_at")
    ) == [
        ("2", 2, 170, 5),
        ("6", 2, 160, None),
    ]


def test_episodes_handle_duplicates_ties_nulls_and_reused_uris(site):
    samples_by_hour = [
        [("a", FINE), ("a", 99.0)],
        [(None, DEGRADED), ("b", 170.0), ("c", FINE), ("d", FINE), ("e", DEGRADED)],
        [("f", None)],
        [("reused", DEGRADED)],
        [("reused", 160.0), ("reused", 155.0)],
        [("g", FINE), ("g", 99.0)],
        [("h", FINE), ("lone", DEGRADED)],
    ]
    samples = [
        sample(uri, value, f"2024-01-29 0{hour}:00")
        for hour, tied_samples in enumerate(samples_by_hour)
        for uri, value in tied_samples
    ]
    site.deliver(
        historic_latency=[entry(), entry(), entry("2024-01-27"), entry(ip_type=None)],
        raw_samples=[
            *samples,
            sample("unlabelled", FINE, labels=None),
            *reversed(samples),
        ],
    )
    result_df = site.run(diagnosis.degradation_episodes)
    assert rows_of(
        result_df, "first_sample_uri", "samples", "worst_value", F.hour("recovered_at")
    ) == [
        (None, 2, 170, 1),
        ("e", 4, 160, 5),
    ]


def test_series_with_colliding_concatenated_keys_have_separate_episodes(site):
    key_pairs = [("", "ab"), ("a", "b"), ("a", 'b","c'), ('a","b', "c"), ("ab", "")]
    site.deliver(
        historic_latency=[
            entry(machine_type=machine, ip_type=ip)
            for machine, ip in [*key_pairs, ("ab", None)]
        ],
        raw_samples=[
            sample(
                f"{n}{suffix}",
                DEGRADED,
                labels=packed(vm_1_machine_type=machine, ip_type=ip),
            )
            for n, (machine, ip) in enumerate([*key_pairs, ("ab", "null")])
            for suffix in "xy"
        ],
    )
    result_df = site.run(diagnosis.degradation_episodes)
    assert rows_of(result_df, "machine_type", "ip_type", "samples") == [
        (*pair, 2) for pair in key_pairs
    ]


def test_alerts_sharing_a_zone_within_fifteen_minutes_are_grouped_transitively(site):
    links = {"a": ("1", "2", 0), "b": ("3", "2", 900), "c": ("3", "4", 1800)}
    links |= {"too late": ("4", "5", 2700.001), "elsewhere": ("8", "9", 900)}
    site.deliver(
        prior_alerts=[
            alert(name, to_epoch_seconds(NOON) + seconds, s_zone=source, r_zone=target)
            for name, (source, target, seconds) in links.items()
        ]
    )
    result_df = site.run(diagnosis.alert_incident_groups)
    assert rows_of(result_df, "incident_id", "incident_alerts") == [
        *[("a", 3)] * 3,
        ("elsewhere", 1),
        ("too late", 1),
    ]


def test_replay_reevaluates_only_samples_after_high_water_mark(site):
    site.deliver(
        historic_latency=[entry("2024-01-10"), entry("2024-01-12", hist_avg=50.0)],
        raw_samples=[
            sample("behind the mark", FINE, "2024-01-10 01:00"),
            sample("at once", DEGRADED, "2024-01-10 02:00"),
            sample("at the mark", FINE, "2024-01-10 02:00"),
            sample("two days later", FINE, "2024-01-10 03:00"),
        ],
    )
    result_df = site.run(alert_history.daily_run_replay)
    assert rows_of(result_df, "sample_uri", F.day("run_day"), F.day("entry_date")) == [
        ("at once", 10, 10),
        ("two days later", 12, 12),
    ]


def test_threshold_sweep_excludes_values_equal_to_a_limit(site):
    values = (106.0, 105.0, 96.0, 95.0, 90.0)
    site.deliver(
        historic_latency=[entry()], raw_samples=[sample(str(v), v) for v in values]
    )
    sweep_rows = rows_of(
        site.run(alert_history.threshold_sweep),
        "test",
        "k",
        "pct",
        "above",
        "small_dips",
        "drops",
    )
    counts = {row[1:3]: row[3:] for row in sweep_rows if row[0] == "ping"}
    assert len(sweep_rows) == 48
    assert [counts[key] for key in ((3, 5), (4, 5), (5, 1), (6, 1), (1, 10))] == [
        (1, 1, 1),
        (1, 0, 1),
        (1, 0, 1),
        (0, 0, 1),
        (0, 2, 0),
    ]


def test_alert_is_premature_only_if_baseline_is_newer_than_sample(site):
    cases = {"confirmed": DEGRADED, "withdrawn": 105.0, "same day": DEGRADED}
    site.deliver(
        historic_latency=[entry("2024-01-27"), entry("2024-01-28", hist_avg=10.0)],
        raw_samples=[
            sample(name, value, "2024-01-27 12:00") for name, value in cases.items()
        ],
        prior_alerts=[alert("same day", hist_entry_date="2024-01-27")]
        + [
            alert(n, hist_entry_date="2024-01-28")
            for n in ("confirmed", "withdrawn", "unknown")
        ],
    )
    result_df = site.run(alert_history.premature_alert_audit)
    assert rows_of(result_df, "sample_uri", "verdict", "proper_entry_date") == [
        ("confirmed", "confirmed", date(2024, 1, 27)),
        ("unknown", "unknown", None),
        ("withdrawn", "withdrawn", date(2024, 1, 27)),
    ]


def test_subtotals_count_distinct_alerts_instead_of_summing_groups(site):
    site.deliver(
        prior_alerts=[
            alert("a"),
            alert("a"),
            alert("a", s_reg="oak-north1"),
            alert("b", 0.0),
        ],
        prior_generic_alerts=[generic_alert("g"), generic_alert("h", "2024-01-11")],
    )
    result_df = site.run(alert_tables.alert_summary).filter("level != 'region_pair'")
    assert rows_of(
        result_df, "source", F.day("day"), "alerts", "runs", "stored_rows"
    ) == [
        ("prior_alerts", None, 1, 1, 3),
        ("prior_alerts", 27, 1, 1, 3),
        ("prior_generic_alerts", None, 2, 1, 2),
        ("prior_generic_alerts", 10, 1, 1, 1),
        ("prior_generic_alerts", 11, 1, 1, 1),
    ]


def test_threshold_tuning_uses_strict_limits_and_latest_non_null_review(site):
    reviews = [("real", 0), ("real", 1), ("real", None), ("noise", 0)]
    site.deliver(
        prior_alerts=[
            alert("real"),
            alert("noise", sample_value=94.0),
            alert("unreviewed"),
        ],
        alert_reviews=[
            {
                "review_id": n,
                "sample_uri": uri,
                "reviewed_at": to_datetime(NOON),
                "is_real": is_real,
            }
            for n, (uri, is_real) in enumerate(reviews)
        ],
    )
    result_df = site.run(learning.review_threshold_tuning).filter("k BETWEEN 5 AND 10")
    assert rows_of(
        result_df, "k", "real_kept", "noise_kept", "precision_rate", "recall_rate"
    ) == [
        (5, 1, 1, 0.5, 1),
        (6, 1, 0, 1, 1),
        (8, 1, 0, 1, 1),
        (10, 0, 0, None, 0),
    ]
