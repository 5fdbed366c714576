from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.sources.schemas import ALERTS
from driftwatch.sources.scratch import scratch_path, stage, staging_scope
from driftwatch.sources.tables import StoredTable, WriteError
from driftwatch.streaming import state
from tests.compare import rows_of
from tests.rows import alert
from tests.sites import make_dataframe

SCHEMA = "id bigint, name string"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table, which is seeded with a single row."""
    origin_path = str(tmp_path / "origin")
    make_dataframe(spark, [(0, "origin")], SCHEMA).write.parquet(origin_path)
    return lambda: StoredTable(spark, str(tmp_path / "table"), SCHEMA, origin_path)


def test_append_matches_columns_by_name(spark, open_table):
    open_table().append(make_dataframe(spark, [("swapped", 1)], "name string, id int"))
    open_table().append(spark.range(2, 3))
    assert rows_of(open_table().read(), "id", "name") == [
        (0, "origin"),
        (1, "swapped"),
        (2, None),
    ]
    assert rows_of(open_table().read_origin(), "id") == [0]


def test_table_accepts_nulls_after_non_nullable_first_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(make_dataframe(spark, [(None,)], "id bigint"))
    assert rows_of(table.read(), "id") == [None, 0]


def test_schema_evolution_is_opt_in(spark, open_table):
    extra_column_df = make_dataframe(spark, [(1, True)], "id bigint, extra boolean")
    with pytest.raises(WriteError, match="no column extra"):
        open_table().append(extra_column_df)
    open_table().append(extra_column_df, widen=True)
    open_table().append(spark.range(2, 3))
    assert rows_of(open_table().read(), "id", "extra") == [
        (0, None),
        (1, True),
        (2, None),
    ]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_partial_write_failure_leaves_table_unchanged(spark, open_table, write):
    failing_df = spark.range(0, 40, 1, 4).filter(
        F.assert_true(F.col("id") < 39).isNull()
    )
    with pytest.raises(WriteError):
        write(open_table(), failing_df)
    assert rows_of(open_table().read(), "id") == [0]
    open_table().append(spark.range(1, 2))
    assert rows_of(open_table().read(), "id") == [0, 1]


def test_replacing_table_from_itself_preserves_reader_snapshot(open_table):
    snapshot_df = open_table().read()
    open_table().replace(snapshot_df.withColumn("id", F.col("id") + 5))
    assert rows_of(open_table().read(), "id") == [5]
    assert rows_of(snapshot_df, "id") == [0]


def test_tagged_append_is_idempotent(spark, open_table):
    open_table().append_once(spark.range(1, 2), "step")
    assert rows_of(open_table().append_once(spark.range(7, 9), "step"), "id") == [1]
    assert rows_of(open_table().read(), "id") == [0, 1]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    def make_entries(name: str, *days: int):
        rows = [(date(2024, 1, day), name) for day in days]
        return make_dataframe(spark, rows, "entry_date date, name string")

    table = StoredTable(spark, str(tmp_path), partition_by=["entry_date"])
    table.append(make_entries("first", 1, 2, 3, 4))
    table.replace_partitions(
        make_entries("second", 3, 4), DateRange(date(2024, 1, 2), date(2024, 1, 4))
    )
    table.replace_partitions(make_entries("third", 4), [date(2024, 1, 4)])
    table.append(make_entries("late", 4))
    stored_rows = rows_of(
        StoredTable(spark, str(tmp_path)).read(), F.day("entry_date"), "name"
    )
    assert stored_rows == [(1, "first"), (3, "second"), (4, "late"), (4, "third")]


def test_concurrent_appends_are_both_logged(spark, site, monkeypatch):
    site.deliver(prior_alerts=[])
    store = site.workspace().alert_store()
    monkeypatch.setattr(store.table, "version", lambda: 0)
    for name in ("one", "other"):
        store.publish(make_dataframe(spark, [alert(name)], ALERTS), "step")
    assert site.logged() == ["one", "other"]


def test_keyed_table_preserves_latest_change_across_compactions(
    spark, site, monkeypatch
):
    monkeypatch.setattr(state, "COMPACT_AFTER", 2)
    steps = [
        ({1: "a", None: "b"}, []),
        ({1: "c", 2: "d"}, [1, None]),
        ({}, [2]),
        ({2: "a"}, []),
    ]
    expected = {}
    for index, (upserts, deleted_keys) in enumerate(steps):
        table = state.KeyedTable(site.workspace(), "keyed", SCHEMA, ["id"])
        deletes_df = (
            make_dataframe(spark, [(key, None) for key in deleted_keys], SCHEMA)
            if deleted_keys
            else None
        )
        table.upsert(
            make_dataframe(spark, list(upserts.items()), SCHEMA),
            f"step-{index}",
            instead_of=deletes_df,
        )
        expected = {
            key: expected[key] for key in expected if key not in deleted_keys
        } | upserts
        assert dict(rows_of(site.read("keyed"), "id", "name")) == expected
    assert list(site.state_dir.glob("keyed/*.replace.*"))


def test_small_upsert_does_not_compact_large_table(spark, site, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_AFTER", 1)
    table = state.KeyedTable(site.workspace(), "keyed", "id bigint", ["id"])
    table.upsert(spark.range(100), "large")
    table.upsert(spark.range(99, 101), "small")
    assert table.read().count() == 101
    assert not list(site.state_dir.glob("keyed/*.replace.*"))


def test_single_key_batch_reads_and_writes_only_its_bucket(spark, site):
    state.KeyedTable(site.workspace(), "keyed", "id bigint", ["id"]).upsert(
        spark.range(200), "all"
    )
    table = state.KeyedTable(
        site.workspace(state_buckets=3), "keyed", "id bigint", ["id"]
    )
    target_bucket = spark.range(7, 8).select(F.pmod(F.hash("id"), F.lit(16))).first()[0]
    for file in site.state_dir.glob("keyed/*/*/*.parquet"):
        if file.parent.name != f"_bucket_of_16={target_bucket}":
            file.write_text("corrupted by the test, so that reading it would fail")

    assert rows_of(table.read(spark.range(7, 8)), "id") == [7]
    table.upsert(spark.range(7, 8), "one")
    written_buckets = [
        bucket_dir.name for bucket_dir in site.state_dir.glob("keyed/*.one.*/*=*")
    ]
    assert written_buckets == [f"_bucket_of_16={target_bucket}"]


def test_open_table_sees_commits_from_other_writers(spark, open_table):
    reader = open_table()
    for row_id in range(1, 4):
        open_table().append(spark.range(row_id, row_id + 1))
        if row_id == 1:
            assert reader.version() == 1
    assert rows_of(reader.read(), "id") == [0, 1, 2, 3]


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_input_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_input_dir(stage(spark.range(3)))
    with staging_scope(spark):
        scoped_dir = get_input_dir(stage(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "stage")
