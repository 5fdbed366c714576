"""Boundary tests for label and coverage reports, with hand-computed expected values."""

from pyspark.sql import functions as F

from driftwatch.plans import coverage, generic_runs, labels
from driftwatch.series import THROUGHPUT
from tests.compare import rows_of
from tests.rows import (
    NOON,
    alert,
    daily,
    entry,
    to_epoch_seconds,
    packed,
    sample,
    wide_sample,
)


def test_baseline_is_valid_for_thirty_days_from_entry_date(site):
    site.deliver(
        historic_latency=[
            entry("2023-12-21"),
            entry("2023-12-21", ip_type="x", std_dev=None),
        ],
        raw_samples=[
            *(
                sample(d, 1.0, d)
                for d in ("2023-12-20", "2023-12-21", "2024-01-20", "2024-01-21")
            ),
            sample("incomplete", 1.0, "2024-01-01", labels=packed(ip_type="x")),
            sample("new", 1.0, "2024-01-02", labels=packed(ip_type="y")),
            sample("timeless", 1.0, 0.0),
        ],
    )
    result_df = site.run(coverage.unchecked_sample_audit)
    assert rows_of(result_df, F.col("day").cast("string"), "status") == [
        (None, "unusable"),
        ("2023-12-20", "baseline_too_young"),
        ("2023-12-21", "judged"),
        ("2024-01-01", "baseline_incomplete"),
        ("2024-01-02", "no_baseline"),
        ("2024-01-20", "judged"),
        ("2024-01-21", "baseline_expired"),
    ]


def test_samples_are_skipped_at_high_water_mark_or_when_it_is_missing(site):
    times = (
        "2024-01-27 23:59:59",
        "2024-01-28",
        NOON,
        "2024-01-30 23:59:59",
        "2024-01-31",
    )
    site.deliver(
        prior_alerts=[alert("mark", NOON)],
        raw_samples=[
            *(sample(t, None, t) for t in times),
            sample("other", 1.0, kind=THROUGHPUT),
        ],
    )
    result_df = site.run(coverage.high_water_marks)
    assert rows_of(result_df, "test", "mark", "pending_samples", "skipped_samples") == [
        ("iperf", None, 0, 1),
        ("ping", to_epoch_seconds(NOON), 1, 2),
    ]


def test_series_is_silent_when_last_sample_precedes_window(site):
    days = {"heard": (20, 21, 28), "silent": (27, 31)}
    site.deliver(
        raw_samples=[
            row for name in days for day in days[name] for row in daily(name, [1], day)
        ]
    )
    result_df = site.run(coverage.silent_series)
    columns = ("ip_type", "active_days", "longest_gap_days", "silent_days", "silent")
    assert rows_of(result_df, *columns) == [
        ("heard", 3, 6, 2, False),
        ("silent", 1, 0, 3, True),
    ]


def test_top_ten_noisiest_series_require_ten_samples_and_break_ties_by_name(site):
    steady = [row for name in "abcdefghij" for row in daily(name, [5] * 10)]
    noisy = daily("noisy", [1, 3] * 5) + daily("nine in time", [1, 9] * 5, first_day=21)
    site.deliver(raw_samples=steady + noisy)
    ranking = rows_of(site.run(coverage.noisiest_series), "noise_rank", "ip_type")
    assert ranking == list(enumerate(["noisy", *"abcdefghi"], 1))


def test_label_parsing_uses_first_terminated_pair_per_key(site):
    raw_labels = {
        "a": "|k:1|,|k:2|e:|:x|cut:off",
        "b": "|k:0:5|,|K:1|",
        "c": None,
        "d": "",
    }
    site.deliver(
        raw_samples=[sample(uri, 1.0, labels=text) for uri, text in raw_labels.items()]
        * 2
    )
    assert rows_of(
        site.run(labels.label_pairs), "sample_uri", "label_key", "label_value"
    ) == [
        ("a", "e", ""),
        ("a", "k", "1"),
        ("b", "K", "1"),
        ("b", "k", "0:5"),
    ]
    profile_df = site.run(labels.label_key_profile)
    columns = ("label_key", "share", "empty_values", "distinct_values", "top_value")
    assert rows_of(profile_df, *columns) == [
        ("K", 0.25, 0, 1, "1"),
        ("e", 0.25, 1, 1, ""),
        ("k", 0.5, 0, 2, "0:5"),
    ]


def test_label_extract_reads_region_up_to_second_dash_and_rounds_timestamp(site):
    text = "|sending_zone:local|,|vm_1_zone:a-b-c|ip_type:|,|receiving_zone:x-y-z"
    site.deliver(
        raw_samples=[sample("s", 1.0, to_epoch_seconds(NOON) + 0.9999996, labels=text)]
        * 2
    )
    columns = (
        "sending_region",
        "vm1_region",
        "ip_type",
        "receiving_zone",
        "receiving_region",
    )
    actual = rows_of(site.run(labels.label_extract), *columns, F.second("sample_time"))
    assert actual == [("local|,|vm_1_zone:a-b", "a-b", "", None, None, 1)] * 2


def test_recency_is_ranked_per_setup_and_per_test_within_setup(site):
    site.deliver(
        wide_samples=[
            wide_sample("newest", 1.0, "2024-01-30", test="netperf"),
            wide_sample("older", 1.0),
            wide_sample("unset", 1.0, vm_1_mtu=None),
        ]
    )
    result_df = site.run(generic_runs.wide_sample_recency)
    assert rows_of(
        result_df, "sample_uri", "recency", "recency_in_test", "setup_is_complete"
    ) == [
        ("newest", 1, 1, True),
        ("older", 2, 1, True),
        ("unset", 1, 1, False),
    ]
