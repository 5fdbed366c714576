import json
import math

from driftwatch.plans import alert_runs, alert_tables
from tests.compare import rows_of
from tests.rows import alert, entry, to_epoch_seconds, to_datetime, packed, sample


def test_deduplication_keeps_earliest_alert_row_intact(site):
    site.deliver(
        prior_alerts=[
            alert("a", hist_entry_date=None, hist_avg=1.0),
            alert("a", hist_entry_date="2024-01-21", hist_avg=2.0),
            alert("a", hist_avg=None, threshhold=1.0),
            *[alert("a", hist_avg=3.0)] * 2,
            alert("b"),
        ]
    )
    assert rows_of(site.run(alert_tables.alert_table_dedup), "copies") == [1, 5]
    assert rows_of(site.run(alert_tables.alert_table_dedup), "copies") == [1, 1]
    stored_rows = rows_of(
        site.read("prior_alerts"), "sample_uri", "hist_avg", "threshhold"
    )
    assert stored_rows == [("a", 3, 104), ("b", 100, 104)]


def test_schema_migration_backfills_new_columns_and_allows_appends(site):
    site.deliver(
        prior_alerts=[
            alert("in samples", labels=packed(ip_type="ignored")),
            alert("gone", labels=packed(ip_type="own")),
            alert("bare"),
        ],
        raw_samples=[
            sample("in samples", 1.0),
            sample("in samples", 1.0),
            sample("new", 150.0),
        ],
        historic_latency=[entry()],
    )
    site.run(alert_tables.alert_table_add_columns)
    site.run(alert_runs.latency_alert_run)
    assert rows_of(
        site.read("prior_alerts"), "sample_uri", "ip_type", "filled_from"
    ) == [
        ("bare", None, "none"),
        ("gone", "own", "alert"),
        ("in samples", "internal", "sample"),
        ("new", "internal", None),
    ]


def test_log_export_includes_all_columns_and_batch_number(site):
    start = to_epoch_seconds("2024-01-10")
    edge_case = alert(
        "odd", math.nan, labels='|note:"naïve" \\ \n 𝄞|', hist_avg=0.1 + 0.2
    )
    site.deliver(
        prior_alerts=[edge_case, *(alert(f"a{n}", start - n) for n in range(200))]
    )
    exported_df = site.run(alert_tables.alert_log_export)

    batch_by_uri = dict(rows_of(exported_df, "sample_uri", "batch_no"))
    assert batch_by_uri == {f"a{n}": 2 - n // 100 for n in range(200)} | {"odd": 3}
    files = (site.state_dir / "exported_alert_log").glob("*/part-*")
    entries = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    del edge_case["sample_timestamp"]
    assert {"message": "Benchmark Alert", "batch_no": 3, "labels": edge_case} in entries


def test_reconciliation_includes_new_alerts_and_quarantines_malformed_entries(site):
    # Synthetic test data: a truncated log entry.
    truncated = {
        "entry_id": 1,
        "logged_at": to_datetime("2024-01-27"),
        "payload": '{"message": "Bench',
    }
    site.deliver(
        prior_alerts=[alert("unlogged")],
        alert_log=[truncated],
        raw_samples=[sample("new", 150.0)],
        historic_latency=[entry()],
    )
    site.run(alert_runs.alert_merge_new)
    statuses = dict(
        rows_of(site.run(alert_tables.alert_log_reconcile), "sample_uri", "status")
    )
    assert statuses == {"new": "matched", "unlogged": "table_only"}
    assert rows_of(site.read("quarantined_log_entries"), "payload") == [
        truncated["payload"]
    ]


def test_deduplication_ranks_non_finite_values_as_nulls(site):
    site.deliver(
        prior_alerts=[
            alert("a", hist_avg=-math.inf),
            alert("a", hist_avg=3.0),
            alert("b", hist_avg=math.inf, threshhold=2.0),
            alert("b", hist_avg=None, threshhold=1.0),
            alert("c", hist_avg=math.inf),
            alert("c", hist_avg=None),
        ]
    )
    deduplicated_rows = rows_of(
        site.run(alert_tables.alert_table_dedup), "sample_uri", "hist_avg"
    )
    assert deduplicated_rows == [("a", 3), ("b", None), ("c", math.inf)]


def test_restore_inserts_log_only_alerts_and_logs_table_only_alerts(site):
    def make_payload(uri: str, **overrides) -> str:
        return json.dumps(
            {"message": "Benchmark Alert", "labels": alert(uri, **overrides)}
        )

    # Synthetic test data: JSON fields of the wrong type and a truncated entry.
    site.deliver(
        prior_alerts=[alert("stored"), alert("stored"), alert("both")],
        alert_log=[
            (1, to_datetime("2024-01-28"), make_payload("lost", sample_value=1.0)),
            (
                2,
                to_datetime("2024-01-27"),
                make_payload("lost", hist_avg="100", s_reg=7, sample_value=2),
            ),
            (3, to_datetime("2024-01-27"), make_payload("both")),
            (4, to_datetime("2024-01-27"), make_payload("cut")[:-1]),
        ],
    )
    for _ in range(2):
        restored_df = site.run(alert_tables.alert_log_restore)
        columns = ("sample_uri", "restored_from", "hist_avg", "s_reg", "sample_value")
        assert rows_of(restored_df, *columns) == [
            ("both", None, 100, "ash-east1", 110),
            ("lost", 2, None, None, 2),
            *[("stored", None, 100, "ash-east1", 110)] * 2,
        ]
        (new_payload,) = rows_of(
            site.read("alert_log").filter("entry_id > 4"), "payload"
        )
        assert json.loads(new_payload)["labels"]["sample_uri"] == "stored"
        assert rows_of(site.read("quarantined_log_entries"), "entry_id") == [4]
