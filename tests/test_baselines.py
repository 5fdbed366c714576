import math
from datetime import date

from pyspark.sql import functions as F

from driftwatch.plans import alert_runs, baselines
from driftwatch.series import THROUGHPUT
from tests.compare import assert_same_rows, rows_of
from tests.rows import alert, entry, packed, sample


def test_rollup_is_idempotent_and_next_alert_run_uses_new_baseline(site):
    values = {"01-19": 500.0, "01-20": 9.0, "01-25": 10.0, "01-29": 11.0, "01-30": 20.0}
    site.deliver(
        raw_samples=[sample(day, value, f"2024-{day}") for day, value in values.items()]
        + [sample("fast", 7.0, kind=THROUGHPUT)],
        historic_latency=[entry()],
        prior_alerts=[alert("old")],
    )
    assert_same_rows(
        site.run(baselines.baseline_rollup), site.run(baselines.baseline_rollup)
    )

    latency_df = site.read("historic_latency")
    throughput_df = site.read("historic_throughput")
    assert "sending_thread_count" not in latency_df.columns
    assert rows_of(latency_df, "hist_avg", "std_dev") == [(10, 1), (100, 1)]
    assert rows_of(throughput_df, "sending_thread_count", "hist_avg", "std_dev") == [
        ("1", 7, None)
    ]
    assert rows_of(site.run(alert_runs.latency_alert_run), "sample_uri") == ["01-30"]


def test_zone_without_baseline_falls_back_to_region_baseline(site):
    def make_zone_sample(suffix: str, value: float, day: str) -> dict:
        return sample(
            suffix, value, day, labels=packed(sending_zone=f"ash-east1-{suffix}")
        )

    history = [
        make_zone_sample(zone, value, "2024-01-25")
        for zone, value in zip("abc", (9, 10, 11))
    ]
    site.deliver(raw_samples=[*history, make_zone_sample("d", 20.0, "2024-01-30")])
    site.run(baselines.region_baseline_rollup)
    assert rows_of(site.read("region_baselines"), "hist_avg", "std_dev") == [(10, 1)]
    alerts_df = site.run(alert_runs.region_fallback_alerts)
    assert rows_of(alerts_df, "sending_zone", "hist_avg") == [("ash-east1-d", 10)]


def test_backfill_rerun_overwrites_entries_for_same_date(site):
    site.deliver(
        raw_samples=[sample("early", 5.0, "2023-12-11"), sample("first", 10.0)]
    )
    site.run(baselines.baseline_backfill)
    site.deliver(raw_samples=[sample("late", 20.0)])
    site.run(baselines.baseline_backfill, run_day=date(2024, 1, 31))
    stored_df = site.read("backfilled_latency").filter("hist_range_days = 10")
    assert rows_of(
        stored_df, F.col("entry_date").cast("string"), "samples", "hist_avg"
    ) == [
        ("2023-12-21", 1, 5),
        ("2024-01-30", 2, 15),
        ("2024-01-31", 2, 15),
    ]


def test_refresh_upserts_only_entries_with_samples(site):
    site.deliver(
        raw_samples=[sample("late", 7.0, "2024-01-28", THROUGHPUT)],
        historic_throughput=[
            *[entry("2024-01-28", THROUGHPUT, std_dev=math.nan)] * 2,
            *[entry("2024-01-29", THROUGHPUT)] * 2,
            entry("2024-01-29", THROUGHPUT, hist_range_days=30),
            entry("2024-01-29", THROUGHPUT, ip_type=None),
        ],
    )
    merged_df = site.run(baselines.baseline_refresh_merge)
    assert rows_of(merged_df, F.day("entry_date"), "hist_avg", "refreshed") == [
        *[(28, 100, False)] * 2,
        (29, 7, True),
        *[(29, 100, False)] * 2,
        (30, 7, True),
    ]
    assert_same_rows(site.run(baselines.baseline_refresh_merge), merged_df)
    assert site.read("historic_throughput").filter(F.isnan("std_dev")).count() == 2


def test_compaction_archives_expired_entries_once_and_preserves_control_limits(site):
    duplicates = [
        entry(),
        entry(),
        entry(hist_avg=math.nan, std_dev=9.0),
        entry(std_dev=2.0),
    ]
    site.deliver(
        historic_latency=[entry("2023-12-30"), entry("2023-12-31"), *duplicates]
    )
    limits_df = site.run(baselines.current_control_limits)

    compacted_df = site.run(baselines.baseline_table_compaction)
    assert rows_of(compacted_df, "hist_avg", "std_dev", "copies") == [
        (100, 1, 1),
        (100, 2, 4),
    ]
    assert rows_of(site.run(baselines.baseline_table_compaction), "copies") == [1, 1]
    assert rows_of(site.read("historic_latency_archive"), "entry_date") == [
        date(2023, 12, 30)
    ]
    assert_same_rows(site.run(baselines.current_control_limits), limits_df)


def test_rollup_rerun_includes_late_samples_and_is_otherwise_noop(site):
    input_entry = entry("2024-01-30", hist_avg=5.0)
    site.deliver(raw_samples=[sample("first", 10.0)], historic_latency=[input_entry])
    site.run(baselines.baseline_rollup)
    site.deliver(
        raw_samples=[
            sample("late", 20.0),
            sample("new", 7.0, labels=packed(ip_type="x")),
        ]
    )
    assert rows_of(site.run(baselines.baseline_rollup), "hist_avg") == [7, 15]
    assert rows_of(site.read("historic_latency"), "hist_avg") == [5, 7, 15]

    files_before = site.state_files()
    site.run(baselines.baseline_rollup)
    assert site.state_files() == files_before
