"""Streaming jobs that ingest the lines of uploaded result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.times import utc_day
from driftwatch.series import SERIES_COLUMNS
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources import schemas
from driftwatch.sources.result_lines import (
    SAMPLE_FIELDS,
    UPLOAD_ORDER,
    get_first_uploads,
    invalid_lines,
    is_late,
    parse_lines,
    valid_lines,
)
from driftwatch.sources.scratch import stage
from driftwatch.streaming.runner import read_table_stream, run_stream
from driftwatch.streaming.state import KeyedTable
from driftwatch.workspace import Workspace

STREAMED_SAMPLES = f"{schemas.SAMPLES}, uploaded_at timestamp, copies bigint, file_path string, line_no int"
DAILY_SERIES_STATS = (
    f"{schemas.SERIES}, day date, timely_lines bigint, late_lines bigint, avg_value double,"
    " min_value double, max_value double"
)


def stream_result_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``streamed_samples``: deduplicated samples, with occurrence counts in ``copies``.

    The first line in upload order is kept, regardless of processing order. Invalid lines are
    quarantined in ``streamed_invalid_lines``.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = KeyedTable(
        workspace,
        "streamed_samples",
        STREAMED_SAMPLES,
        ["sample_uri"],
        day=utc_day("uploaded_at"),
        day_may_change=True,
        private=["file_path", "line_no"],
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_first_uploads(df, F.sum("copies").alias("copies"))

    def process_batch(parsed: DataFrame, tag: str) -> None:
        parsed = stage(parsed)
        workspace.table("streamed_invalid_lines").append_once(
            invalid_lines(parsed), tag
        )
        table.upsert(
            deduplicate(valid_lines(parsed).withColumn("copies", F.lit(1))),
            tag,
            deduplicate,
        )

    run_stream(
        workspace,
        "import",
        parse_lines(read_table_stream(workspace, "result_lines")),
        process_batch,
    )
    return table.read().select(*SAMPLE_FIELDS, "uploaded_at", "copies")


def stream_daily_series_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``daily_series_stats``: statistics of on-time lines per series and day.

    A line is late if it was uploaded after its day left the alert window, regardless of
    processing time. Late lines are counted and written to ``late_lines``.
    """
    workspace = Workspace(spark, data_dir, settings)
    keys = (*SERIES_COLUMNS, "day")
    table = KeyedTable(
        workspace, "daily_series_stats", DAILY_SERIES_STATS, keys, day="day"
    )

    def process_batch(lines: DataFrame, tag: str) -> None:
        late_line = F.when(F.col("late"), F.struct(*UPLOAD_ORDER, *SAMPLE_FIELDS))
        lines = stage(
            lines.select("series", "day", "value", "late", late_line.alias("line"))
        )
        workspace.table("late_lines").append_once(
            lines.filter("late").select("line.*"), tag
        )
        line_stats = lines.selectExpr(
            "series.*",
            "day",
            "int(NOT late) AS timely_lines",
            "int(late) AS late_lines",
            *(
                f"if(late, NULL, value) AS {name}_value"
                for name in ("avg", "min", "max")
            ),
        )
        table.upsert(_merge_daily_stats(line_stats), tag, _merge_daily_stats)

    lines = workspace.samples(
        source=valid_lines(parse_lines(read_table_stream(workspace, "result_lines")))
    )
    run_stream(
        workspace,
        "daily",
        lines.withColumn("late", is_late(settings.window_days)),
        process_batch,
    )
    return table.read()


def _merge_daily_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy(*SERIES_COLUMNS, "day").agg(
        F.sum("timely_lines").alias("timely_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.expr(
            "try_divide(sum(avg_value * timely_lines), sum(timely_lines)) AS avg_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
