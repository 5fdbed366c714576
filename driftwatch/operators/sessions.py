"""Sessionize rows by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.times import MICROS_PER_SECOND, time_bucket
from driftwatch.operators.joins import lookup_join


def with_session_start(
    df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` per non-null key. A ``time`` gap over ``gap_seconds`` starts a session.

    Rows are grouped into time buckets of ``gap_seconds``, so all rows in a bucket share a session.
    The window only compares the first and last timestamps of consecutive buckets, whereas
    ``session_window`` would sort all rows of a key in one task.
    """
    bucketed = df.withColumn("slot", time_bucket("time", gap_seconds))
    bucket_bounds = bucketed.groupBy(*keys, "slot").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(key_window))
    is_new_session = F.coalesce(
        idle_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True)
    )
    session_starts = bucket_bounds.withColumn(
        "opened", F.when(is_new_session, F.col("first"))
    ).select(*keys, "slot", F.max("opened").over(key_window).alias("session_start"))
    return lookup_join(bucketed, session_starts, [*keys, "slot"]).drop("slot")
