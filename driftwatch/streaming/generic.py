"""Run the generic alert check on a stream of wide samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.days import ALL_DAYS
from driftwatch.functions import moments
from driftwatch.functions.numbers import is_finite
from driftwatch.functions.times import utc_day
from driftwatch.operators import generic
from driftwatch.operators.samples import flatten_series
from driftwatch.series import WIDE_SERIES_COLUMNS
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources import schemas
from driftwatch.streaming.runner import read_table_stream, run_stream_to_run_day
from driftwatch.streaming.state import KeyedTable, deduplicate_across_batches
from driftwatch.workspace import Workspace

OPEN_ALERTS = (
    f"{schemas.WIDE_SERIES}, sample_uri string, date_time timestamp, value double, side string,"
    " history_samples bigint, hist_avg double, std_dev double"
)
SERIES_PARTS = (
    f"series struct<{schemas.WIDE_SERIES}>, day date, moments {moments.MOMENTS_TYPE},"
    " newest struct<date_time timestamp, sample_uri string, value double>"
)


def stream_generic_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``open_generic_alerts``: series whose latest sample violates historical limits.

    Each series' state is stored as partial aggregates: one per day of history and one for the
    latest sample. A batch evaluates only the series it contains, opening or closing their alerts.
    Samples dated after the run day are deferred until the run day reaches their date.
    """
    workspace = Workspace(spark, data_dir, settings)
    merge = partial(_merge_partial_aggregates, days_back=settings.history_days + 1)
    seen_table = workspace.table("seen_wide_samples", partition_by=["day"])
    state = KeyedTable(workspace, "wide_series_parts", SERIES_PARTS, ["series"])
    table = KeyedTable(
        workspace, "open_generic_alerts", OPEN_ALERTS, WIDE_SERIES_COLUMNS
    )
    series = F.struct(*WIDE_SERIES_COLUMNS).alias("series")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_samples = deduplicate_across_batches(seen_table, batch_df, tag)
        state.upsert(
            merge(generic.summarize_latest_and_history(new_samples, ["series"], "day")),
            tag,
            merge,
        )
        updated_keys, open_alerts = None, None
        if not table.is_new():
            updated_keys = new_samples.select("series")
            open_alerts = table.read(new_samples.select("series.*"))
        latest_with_stats = generic.latest_with_history_stats(state.read(updated_keys))
        alerts = generic.filter_limit_violations(latest_with_stats, settings)
        table.upsert(flatten_series(alerts), tag, instead_of=open_alerts)

    wide_samples = read_table_stream(
        workspace, settings.generic_table, schemas.WIDE_SAMPLES
    )
    stream = (
        generic.filter_monitored_rows(wide_samples, ALL_DAYS)
        .filter(is_finite("value"))
        .select(
            "sample_uri",
            series,
            utc_day("date_time").alias("day"),
            "date_time",
            "value",
        )
    )
    run_stream_to_run_day(workspace, "generic", stream, process_batch)
    return table.read()


def _merge_partial_aggregates(parts: DataFrame, days_back: int) -> DataFrame:
    """Merge each series' partial aggregates and evict days outside the lookback window.

    A sample that is no longer the latest is merged into its daily aggregate. The latest sample
    time never decreases, so evicted days are never needed again.
    """
    latest = F.max("newest").over(Window.partitionBy("hash", "series"))
    latest_or_null = F.expr(
        "if(newest.sample_uri = latest.sample_uri, newest, NULL) AS newest"
    )
    return (
        parts.withColumn("hash", F.xxhash64("series"))
        .withColumn("latest", latest)
        .filter(F.col("day") >= F.date_sub(utc_day("latest.date_time"), days_back))
        .groupBy("hash", "series", "day", latest_or_null)
        .agg(moments.merge())
        .drop("hash")
    )
