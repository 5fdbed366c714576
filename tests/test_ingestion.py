import json
import os

import pytest
from pyspark.sql import functions as F

from driftwatch.plans import ingestion
from driftwatch.series import THROUGHPUT
from driftwatch.sources.result_files import read_result_files
from driftwatch.sources.scratch import staging_scope
from driftwatch.sources.tables import StoredTable, WriteError
from tests.compare import assert_same_rows, rows_of
from tests.rows import packed, sample, make_result_lines

# Synthetic JSON line that simulates a truncated upload.
TRUNCATED_LINE = '{"sample_uri": "cut'


def test_import_appends_new_samples_and_quarantines_invalid_lines_idempotently(site):
    site.deliver(
        raw_samples=[sample("known", 1.0)],
        result_lines=make_result_lines(
            "a", sample("known", 2.0), sample("new", 3.0), "", TRUNCATED_LINE
        )
        + make_result_lines("b", sample("new", 4.0), time="2024-01-29 18:00"),
    )
    assert rows_of(site.run(ingestion.loaded_file_cleanup), "deletable") == [
        False,
        False,
    ]
    assert rows_of(site.run(ingestion.result_file_import), "value", "file_path") == [
        (4, "b")
    ]
    assert site.run(ingestion.result_file_import).isEmpty()

    assert rows_of(site.read("raw_samples"), "sample_uri", "value") == [
        ("known", 1),
        ("new", 4),
    ]
    quarantined = rows_of(
        site.read("quarantined_lines"), "file_path", "line_no", "reason", "body"
    )
    assert quarantined == [("a", 4, "not a JSON object", TRUNCATED_LINE)]
    site.run(ingestion.loaded_file_cleanup)
    assert rows_of(site.read("deletable_files"), "file_path") == ["b"]


def test_daily_cycle_imports_files_logs_alerts_and_is_idempotent(site):
    site.deliver(
        raw_samples=[sample("a", 9.0), sample("a", 9.0), sample("b", 10.0)],
        result_lines=make_result_lines(
            "f", sample("c", 11.0), sample("spike", 20.0, "2024-01-30"), TRUNCATED_LINE
        ),
    )
    alerts_df = site.run(ingestion.daily_cycle)
    assert rows_of(alerts_df, "sample_uri", "hist_avg", "imported") == [
        ("spike", 10, True)
    ]
    assert_same_rows(site.run(ingestion.daily_cycle), alerts_df)

    expected_counts = {
        "raw_samples": 5,
        "quarantined_lines": 1,
        "daily_baselines": 1,
        "daily_alerts": 1,
    }
    assert {
        table: site.read(table).count() for table in expected_counts
    } == expected_counts
    assert site.logged("daily_alerts") == ["spike"]


def test_validation_quarantines_full_record_with_first_failed_check(site):
    invalid_samples = [
        sample("bad_time", None, time=0.0),
        sample("future", None, "2024-01-31"),
        sample("no_value", float("inf"), labels=None),
        sample("not_positive", 0.0, labels=None),
        sample("no_labels", 1.0, labels="", unit=None),
        sample("no_series", 1.0, labels=packed(ip_type=None), unit=None),
        sample("bad_region", 1.0, labels=packed(sending_zone="local"), unit=None),
        sample("wrong_unit", 1.0, unit=None),
    ]
    valid_samples = [
        sample("ok", 1.0),
        sample("ok", 1.0),
        sample("other", 1.0, test="fio", labels="x"),
    ]
    site.deliver(raw_samples=invalid_samples + valid_samples)
    site.run(ingestion.sample_validation)

    assert rows_of(site.read("clean_samples"), "sample_uri", "copies") == [
        ("ok", 2),
        ("other", 1),
    ]
    quarantined_df = site.read("quarantined_samples").drop("sample_day")
    quarantined_by_status = {
        row.status: row.asDict() for row in quarantined_df.collect()
    }
    assert quarantined_by_status == {
        row["sample_uri"]: row | {"status": row["sample_uri"], "copies": 1}
        for row in invalid_samples
    }


def test_repair_normalises_name_time_and_unit_and_recovers_from_interruption(
    site, monkeypatch
):
    malformed = sample(
        "all", 1500.0, test=" PING", metric="average latency ", unit="us"
    )
    malformed["timestamp"] *= 1000
    gbps_sample = sample("fast", 2.0, kind=THROUGHPUT, unit="Gbits/sec")
    unchanged = [
        sample("tab", 1.0, test="ping\t", unit="us"),
        sample("zero", 1.0, 0.0, unit=None),
    ]
    site.deliver(raw_samples=[malformed, malformed, gbps_sample, *unchanged])

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "replace", interrupt)
        site.run(ingestion.sample_repair)
    flag_columns = ("name_repaired", "time_repaired", "unit_repaired")
    assert rows_of(site.run(ingestion.sample_repair), *flag_columns) == [
        *[(False, False, False)] * 2,
        (False, False, True),
        (True, True, True),
    ]
    assert set(rows_of(site.run(ingestion.sample_repair), *flag_columns)) == {
        (False, False, False)
    }

    def read_records(table: str) -> list[dict]:
        return (
            site.read(table)
            .drop("sample_day")
            .orderBy("sample_uri")
            .toArrow()
            .to_pylist()
        )

    repaired = [sample("all", 1.5), sample("fast", 2000.0, kind=THROUGHPUT)]
    assert read_records("raw_samples") == repaired + unchanged
    assert read_records("raw_samples_archive") == [malformed, gbps_sample]


@pytest.mark.parametrize("units", [[], ["ms"], ["us"], ["ms", "us", None]], ids=str)
def test_repair_archives_only_changed_samples(spark, site, units):
    samples = [
        sample(str(n), None, unit=unit, labels=None) for n, unit in enumerate(units)
    ]
    site.deliver(raw_samples=samples * 2)
    original_conf = spark.conf.getAll
    repaired_df = site.run(ingestion.sample_repair)

    expected_flags = [(str(n), unit == "us") for n, unit in enumerate(units)]
    assert rows_of(repaired_df, "sample_uri", "unit_repaired") == expected_flags
    archived = site.read("raw_samples_archive").toArrow().to_pylist()
    assert archived == [row for row in samples if row["unit"] == "us"]
    assert site.read("raw_samples").columns == [*sample("any", 1.0), "sample_day"]
    assert site.read("raw_samples").count() == len(units)
    assert spark.conf.getAll == original_conf


def test_repair_deduplicates_null_and_reused_uris_and_archives_retained_row(site):
    null_uri_sample = sample(None, 2000.0, unit="us", run_uri=None, timestamp=None)
    reused_uri_samples = [
        sample("reused", 1000.0 * day, f"2024-01-0{day}", unit="us") for day in (3, 4)
    ]
    unknown_sample = sample("unknown", 5.0, test=None, metric=None, unit="us")
    site.deliver(
        raw_samples=[
            null_uri_sample,
            null_uri_sample,
            *reused_uri_samples,
            unknown_sample,
        ]
    )
    site.run(ingestion.sample_repair)

    *repaired, unchanged = rows_of(site.read("raw_samples"), "sample_uri", "value")
    assert repaired in ([(None, 2), ("reused", 3)], [(None, 2), ("reused", 4)])
    assert unchanged == ("unknown", 5)
    archived = rows_of(site.read("raw_samples_archive"), "sample_uri", "value")
    assert archived == [(uri, 1000 * value) for uri, value in repaired]


def test_repair_commits_only_after_archiving_and_partitions_by_repaired_day(
    site, monkeypatch
):
    millis_sample = sample("in millis", 1.0, "2024-01-03")
    millis_sample["timestamp"] *= 1000
    samples = [
        millis_sample,
        sample("sound", 2.0),
        sample("timeless", 3000.0, 0.0, unit="us"),
    ]
    site.deliver(
        raw_samples=samples * 2,
        result_lines=make_result_lines("file", sample("uploaded", 4.0)),
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "append_once", interrupt)
        site.run(ingestion.sample_repair)
    assert site.read("raw_samples").toArrow().to_pylist() == samples * 2

    with staging_scope(site.spark):
        site.run(ingestion.sample_repair)
    site.run(ingestion.result_file_import)
    assert rows_of(site.read("raw_samples"), "value", F.day("sample_day")) == [
        (1, 3),
        (2, 29),
        (3, None),
        (4, 29),
    ]
    assert rows_of(site.read("raw_samples_archive"), "value") == [1, 3000]


def test_replace_rejects_stale_draft_after_concurrent_append(spark, site):
    table = site.workspace().table("numbers")
    draft = table.draft(
        spark.range(3).withColumn("odd", F.expr("id % 2 = 1")), flag="odd"
    )
    assert rows_of(draft.rows, "id") == [0, 1, 2] and rows_of(draft.flagged, "id") == [
        1
    ]
    table.append(spark.range(7, 8))
    with pytest.raises(WriteError):
        table.replace(draft)
    assert rows_of(table.read(), "id") == [7]


def test_folder_ingestion_is_incremental_and_preserves_source_files(site, tmp_path):
    def write_file(name: str, mtime: int, *lines: dict | str) -> None:
        path = tmp_path / "up loads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{x if isinstance(x, str) else json.dumps(x)}\n" for x in lines)
        )
        os.utime(path, (mtime, mtime))

    def ingest() -> list[tuple]:
        lines_df = ingestion.ingest_result_folder(
            site.workspace(), str(tmp_path / "up loads")
        )
        return rows_of(lines_df, "file_path", "line_no", "outcome")

    site.deliver(raw_samples=[sample("known", 1.0)])
    write_file(
        "a/b/1 +%.json",
        200,
        sample("known", 2.0),
        "",
        TRUNCATED_LINE,
        sample("new", 3.0),
    )
    write_file("z.json", 100, sample("new", 4.0))
    outcomes = enumerate(["known", "blank", "invalid", "repeat"], 1)
    expected_first_run = [
        *(("a/b/1 +%.json", *outcome) for outcome in outcomes),
        ("z.json", 1, "loaded"),
    ]
    assert ingest() == expected_first_run
    write_file("zz.json", 300, sample("later", 5.0))
    assert ingest() == [*expected_first_run, ("zz.json", 1, "loaded")]
    assert rows_of(site.read("raw_samples"), "value") == [1, 4, 5]
    assert (
        site.read("received_lines").count() == 6
        and site.read("quarantined_lines").count() == 1
    )


@pytest.mark.parametrize("stopped_at", ["received_lines", "raw_samples"])
def test_ingestion_records_duplicates_and_null_uris_exactly_once_after_interruption(
    site, tmp_path, monkeypatch, stopped_at
):
    existing = sample("known", 1.0)
    new = sample("new", None, labels=None)
    null_uri_sample = sample(None, 1.0)
    site.deliver(raw_samples=[existing, existing, null_uri_sample, null_uri_sample])
    lines = [
        existing,
        existing | {"test": None},
        null_uri_sample,
        new | {"timestamp": None},
        new,
        new,
        existing,
    ]
    (upload_dir := tmp_path / "uploads").mkdir()
    (upload_dir / "empty").touch()
    (upload_dir / "full").write_text("".join(f"{json.dumps(line)}\n" for line in lines))
    original_append = StoredTable.append

    def append_then_interrupt(table, *args):
        result = original_append(table, *args)
        if table.path.endswith(stopped_at):
            raise InterruptedError
        return result

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "append", append_then_interrupt)
        ingestion.ingest_result_folder(site.workspace(), str(upload_dir))
    outcomes_df = ingestion.ingest_result_folder(site.workspace(), str(upload_dir))

    assert rows_of(outcomes_df, "line_no", "sample_uri", "outcome") == [
        (1, "known", "known"),
        *((line_no, None, "invalid") for line_no in (2, 3, 4)),
        (5, "new", "loaded"),
        (6, "new", "repeat"),
        (7, "known", "known"),
    ]
    expected_counts = {"raw_samples": 5, "received_lines": 7, "quarantined_lines": 3}
    assert {
        table: site.read(table).count() for table in expected_counts
    } == expected_counts


def test_line_numbers_are_preserved_when_file_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    bodies = ["\ufeffmarked", "", *(f"line {number}\r" for number in range(300))]
    (tmp_path / "large").write_bytes("\n".join(bodies).encode())
    lines_df = read_result_files(spark, str(tmp_path))
    assert rows_of(lines_df, "line_no", "body") == list(enumerate(bodies, 1))
