"""Spark session configuration for driftwatch jobs.

Job results do not depend on these options, the session time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Beyond 2000 partitions Spark averages shuffle block sizes, which hides skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when every lookup partition fits, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce small cached alert DataFrames, which otherwise keep every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job generates dozens of classes; caching them avoids recompilation on the next trigger.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``options`` extend and override `SPARK_OPTIONS`."""
    merged_options = {**SPARK_OPTIONS, **(options or {})}
    return (
        SparkSession.builder.appName("driftwatch")
        .config(map=merged_options)
        .getOrCreate()
    )


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``options`` to actions run in this context, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
