from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from driftwatch.jobs import JOBS
from driftwatch.series import THROUGHPUT
from driftwatch.sources.tables import StoredTable
from driftwatch.streaming import alerts, generic, ingestion, runner, series, state
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.messy import generate_messy_tables
from tests.rows import (
    alert,
    entry,
    to_epoch_seconds,
    make_seed_tables,
    sample,
    make_result_lines,
    wide_sample,
)
from tests.statements import REFERENCE_QUERIES

STREAMED_TABLES = {
    "triggered_alert_stream": "raw_samples",
    "stream_alert_bursts": "prior_alerts",
    "stream_joint_degradation": "raw_samples",
    "stream_generic_alerts": "wide_samples",
    "stream_result_import": "result_lines",
    "stream_daily_series_stats": "result_lines",
    "stream_sliding_baselines": "raw_samples",
    "stream_series_status": "raw_samples",
}
SINK_TABLES = {
    "stream_alert_bursts": "alert_bursts",
    "stream_joint_degradation": "joint_degradations",
    "stream_generic_alerts": "open_generic_alerts",
    "stream_result_import": "streamed_samples",
    "stream_daily_series_stats": "daily_series_stats",
    "stream_sliding_baselines": "sliding_baselines",
    "stream_series_status": "series_status",
}
AFTER_MIDNIGHT = "2024-01-31 00:05"
NEXT_DAY = date(2024, 1, 31)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_out_of_order_files_and_mid_batch_failure(
    site, monkeypatch, name
):
    tables = generate_messy_tables()
    rows = tables.pop(STREAMED_TABLES[name])
    site.deliver(**tables)
    for part in range(3):
        site.deliver(**{STREAMED_TABLES[name]: rows[part::3]})

    original_write = StoredTable._write
    attempt_counter = count()

    def write_then_fail_once(table, new_rows, action, tag="", replaces=()):
        write_result = original_write(table, new_rows, action, tag, replaces)
        if tag.endswith("-1") and next(attempt_counter) == 0:
            raise InterruptedError("stopped by the test")
        return write_result

    monkeypatch.setattr(StoredTable, "_write", write_then_fail_once)
    monkeypatch.setattr(state, "COMPACT_AFTER", 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        site.run(JOBS[name], files_per_batch=1)
    monkeypatch.setattr(state, "COMPACT_AFTER", 2)
    result_df = site.run(JOBS[name], files_per_batch=1)
    expected = run_sql(REFERENCE_QUERIES[name], site.data_dir)
    assert_same_rows(result_df, expected)
    if name in SINK_TABLES:
        assert_same_rows(site.read(SINK_TABLES[name]), expected)


@pytest.mark.parametrize(
    "job",
    [
        alerts.triggered_alert_stream,
        series.stream_series_status,
        generic.stream_generic_alerts,
    ],
)
def test_future_dated_sample_is_deferred_then_processed_once(site, job):
    site.deliver(
        **make_seed_tables(),
        raw_samples=[
            sample("spike", 150.0, AFTER_MIDNIGHT),
            sample("far", 150.0, "2024-02-05"),
        ],
        wide_samples=[
            wide_sample("a", 99.0),
            wide_sample("b", 101.0),
            wide_sample("spike", 200.0, AFTER_MIDNIGHT),
        ],
    )
    assert site.run(job).isEmpty()
    for _ in range(2):
        assert rows_of(site.run(job, run_day=NEXT_DAY), "sample_uri") == ["spike"]
    assert site.logged() == (["spike"] if job is alerts.triggered_alert_stream else [])


def test_joint_degradation_requires_both_metrics_in_same_clock_hour(site):
    site.deliver(
        **make_seed_tables(),
        raw_samples=[
            sample("slow", 150.0, "2024-01-29 10:00"),
            sample("thin", 50.0, "2024-01-29 10:59:59", THROUGHPUT),
            sample("small dip", 95.0, "2024-01-29 10:30", THROUGHPUT),
            sample("next hour", 40.0, "2024-01-29 11:00", THROUGHPUT),
        ],
    )
    result_df = site.run(alerts.stream_joint_degradation)
    columns = (
        F.hour("hour_start"),
        "throughput_samples",
        "max_latency",
        "min_throughput",
    )
    assert rows_of(result_df, *columns) == [(10, 1, 150, 50)]


def test_late_sample_updates_baselines_for_next_ten_days(site):
    first_sample = sample("first", 10.0, "2024-01-10")
    site.deliver(raw_samples=[first_sample])
    site.run(series.stream_sliding_baselines)
    site.deliver(raw_samples=[sample("late", 20.0, "2024-01-01"), first_sample])
    site.run(series.stream_sliding_baselines)
    means = rows_of(site.read("sliding_baselines"), F.day("entry_date"), "hist_avg")
    assert means == list(enumerate([20] * 9 + [15] + [10] * 9, 2))


def test_alert_is_stored_and_logged_once_for_late_or_duplicate_samples(site):
    site.deliver(
        **make_seed_tables(), raw_samples=[sample("newer", 150.0, "2024-01-30")]
    )
    site.run(alerts.triggered_alert_stream)
    site.deliver(
        raw_samples=[sample("newer", 150.0, "2024-01-30"), sample("late", 150.0)]
    )
    assert rows_of(site.run(alerts.triggered_alert_stream), "sample_uri") == [
        "late",
        "newer",
    ]
    site.run(alerts.triggered_alert_stream)
    assert site.logged() == ["newer", "late"]


def test_streams_consume_rows_appended_by_other_jobs(site):
    site.deliver(
        historic_latency=[entry()],
        raw_samples=[sample("delivered", 150.0)],
        result_lines=make_result_lines("file", sample("imported", 160.0)),
    )
    assert site.run(alerts.stream_alert_bursts).isEmpty()
    site.run(JOBS["result_file_import"])
    site.run(alerts.triggered_alert_stream, bootstrap=True)
    assert rows_of(site.run(alerts.stream_alert_bursts), "alerts", "max_value") == [
        (2, 160)
    ]


def test_polling_stream_stops_at_end_of_run_day_without_data_loss(site, monkeypatch):
    monkeypatch.setattr(runner, "time", lambda: to_epoch_seconds("2024-01-30 23:59:59"))
    site.deliver(
        **make_seed_tables(), raw_samples=[sample("evening", 150.0, "2024-01-30 23:00")]
    )
    site.run(alerts.triggered_alert_stream, poll_seconds=1)
    site.deliver(raw_samples=[sample("morning", 150.0, "2024-01-31 01:00")])
    site.run(alerts.triggered_alert_stream, run_day=date(2024, 1, 31))
    assert site.logged() == ["evening", "morning"]


def test_late_alert_merges_two_bursts(site):
    event_times = {
        "a": "2024-01-10 00:00",
        "c": "2024-01-10 12:00",
        "apart": "2024-01-09 17:59",
    }
    site.deliver(prior_alerts=[alert(name, time) for name, time in event_times.items()])
    assert rows_of(site.run(alerts.stream_alert_bursts), "alerts") == [1, 1, 1]
    site.deliver(
        prior_alerts=[alert("b", "2024-01-10 06:00"), alert("c", event_times["c"])]
    )
    assert rows_of(site.run(alerts.stream_alert_bursts), "alerts") == [1, 3]


def test_open_alert_is_inserted_updated_and_deleted(site):
    steps = [
        (
            [
                wide_sample("a", 99.0),
                wide_sample("b", 101.0),
                wide_sample("spike", 200.0),
            ],
            [("spike", 2)],
        ),
        (
            [
                wide_sample("late", 100.0, "2024-01-18"),
                wide_sample("too old", 1e6, "2024-01-17"),
            ],
            [("spike", 3)],
        ),
        ([wide_sample("recovered", 100.0, "2024-01-30")], []),
    ]
    for samples, expected in steps:
        site.deliver(wide_samples=samples)
        open_alerts_df = site.run(generic.stream_generic_alerts)
        assert rows_of(open_alerts_df, "sample_uri", "history_samples") == expected


def test_deduplicates_by_upload_order_and_quarantines_invalid_or_late_lines(site):
    site.deliver(
        result_lines=make_result_lines(
            "second", sample("s", 2.0), "{", "", time="2024-02-01"
        )
    )
    site.run(ingestion.stream_result_import)
    site.deliver(
        result_lines=make_result_lines(
            "first", sample("s", 1.0), time="2024-01-31 23:59"
        )
    )
    assert rows_of(site.run(ingestion.stream_result_import), "value", "copies") == [
        (1, 2)
    ]
    assert rows_of(site.read("streamed_invalid_lines"), "file_path", "line_no") == [
        ("second", 2)
    ]

    stats_df = site.run(ingestion.stream_daily_series_stats)
    assert rows_of(stats_df, "timely_lines", "late_lines", "avg_value") == [(1, 1, 1)]
    assert rows_of(site.read("late_lines"), "file_path") == ["second"]


def test_series_status_keeps_latest_sample_and_becomes_silent_when_stale(site):
    site.deliver(**make_seed_tables(), raw_samples=[sample("latest", 150.0)])
    site.run(series.stream_series_status)
    site.deliver(raw_samples=[sample("older", 100.0, "2024-01-28")])
    status_df = site.run(series.stream_series_status)
    assert rows_of(status_df, "sample_uri", "status") == [("latest", "degraded")]
    status_df = site.run(series.stream_series_status, run_day=date(2024, 2, 1))
    assert rows_of(status_df, "sample_uri", "status") == [("latest", "silent")]
