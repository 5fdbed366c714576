"""Streaming jobs that maintain per-series tables from incoming raw samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions import moments
from driftwatch.functions.limits import Limits
from driftwatch.functions.times import utc_day
from driftwatch.operators.baselines import HAS_BASELINE, trailing_moments
from driftwatch.operators.groups import aggregate_by
from driftwatch.series import SERIES_COLUMNS
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources import schemas
from driftwatch.streaming.runner import (
    read_table_stream,
    run_stream,
    run_stream_to_run_day,
)
from driftwatch.streaming.state import KeyedTable, deduplicate_across_batches
from driftwatch.workspace import Workspace

SLIDING_BASELINES = (
    f"{schemas.SERIES}, entry_date date, moments {moments.MOMENTS_TYPE}, samples bigint,"
    " hist_avg double, std_dev double"
)
SERIES_STATUS = f"{schemas.SERIES}, sample_uri string, sample_time timestamp, value double, status string"


def stream_sliding_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert every ``sliding_baselines`` entry affected by new or late-arriving samples.

    Entries store mergeable moments, so each micro-batch updates them without rescanning history.
    """
    workspace = Workspace(spark, data_dir, settings)
    seen_table = workspace.table("seen_samples", partition_by=["day"])
    keys = (*SERIES_COLUMNS, "entry_date")
    baseline_table = KeyedTable(
        workspace,
        "sliding_baselines",
        SLIDING_BASELINES,
        keys,
        day="entry_date",
        private=["moments"],
    )

    def merge_moments(df: DataFrame) -> DataFrame:
        return _with_baseline_stats(df.groupBy(*keys).agg(moments.merge()))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        moments_df = trailing_moments(
            deduplicate_across_batches(seen_table, batch_df, tag),
            [settings.history_days],
        )
        baseline_table.upsert(
            _with_baseline_stats(
                moments_df.select("series.*", "entry_date", "moments")
            ),
            tag,
            merge_moments,
        )

    stream_df = workspace.samples(source=read_table_stream(workspace, "raw_samples"))
    run_stream(
        workspace,
        "sliding",
        stream_df.select("sample_uri", "series", "day", "value"),
        process_batch,
    )
    return baseline_table.read().drop("moments")


def stream_series_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each series' latest sample and its status into ``series_status``.

    The status is silent, unjudged, degraded or ok. Samples dated after the run day are deferred
    until the run day reaches their date.
    """
    workspace = Workspace(spark, data_dir, settings)
    status_table = KeyedTable(workspace, "series_status", SERIES_STATUS, SERIES_COLUMNS)

    # A silent series sends no sample to trigger an update, so recompute statuses each run day.
    if not status_table.is_new():
        existing_df = status_table.read().withColumnRenamed("status", "shown")
        changed_df = (
            _with_status(existing_df, workspace).filter("status != shown").drop("shown")
        )
        status_table.upsert(changed_df, f"day-{settings.run_day}")

    def get_latest_status(samples_df: DataFrame) -> DataFrame:
        latest_sample = F.max(F.struct("sample_time", "sample_uri", "value")).alias(
            "latest"
        )
        latest_df = aggregate_by(samples_df, SERIES_COLUMNS, latest_sample)
        return _with_status(latest_df.select(*SERIES_COLUMNS, "latest.*"), workspace)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        status_table.upsert(get_latest_status(batch_df), tag, get_latest_status)

    stream_df = workspace.samples(
        source=read_table_stream(workspace, "raw_samples")
    ).selectExpr("series.*", "day", "time AS sample_time", "sample_uri", "value")
    run_stream_to_run_day(workspace, "status", stream_df, process_batch)
    return status_table.read()


def _with_baseline_stats(entries_df: DataFrame) -> DataFrame:
    return entries_df.select(
        "*", moments.count().alias("samples"), *moments.baseline_columns()
    )


def _with_status(latest_df: DataFrame, workspace: Workspace) -> DataFrame:
    status = (
        F.when(utc_day("sample_time") < workspace.settings.alert_window.first, "silent")
        .when(~F.expr(HAS_BASELINE), "unjudged")
        .when(Limits.per_kind(workspace.settings).degraded(), "degraded")
        .otherwise("ok")
    )
    return (
        latest_df.withColumn("series", F.struct(*SERIES_COLUMNS))
        .join(workspace.current_baselines(), "series", "left")
        .select(*latest_df.columns, status.alias("status"))
    )
