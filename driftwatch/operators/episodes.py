"""Detect episodes of consecutive degraded samples in a series (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftwatch.operators.groups import with_ordered_chunks


def find_degraded_episodes(samples: DataFrame) -> DataFrame:
    """Return one row per maximal run of ``degraded`` samples in a ``series`` ordered by ``time``.

    Output columns: ``series``, ``first_sample_uri``, ``started_at``, ``ended_at``, ``samples``, the
    ``low`` and ``high`` values, and ``recovered_at`` (the time of the next sample).

    To avoid sorting a whole series in one task, segments are first found within chunks. Only those
    on a chunk boundary, at most two per chunk, are then grouped by series and merged. Every sample
    is shuffled and sorted with its ``series``, so prefer a compact key for that column.
    """
    segments = _episodes_within_chunks(
        with_ordered_chunks(samples, "series", "time", "sample_uri")
    )
    is_boundary = F.expr("piece = 1 OR recovered_at IS NULL")
    segments = segments.filter(F.col("degraded") | is_boundary).withColumn(
        "alone", F.when(~is_boundary, F.struct("chunk", "piece"))
    )

    series_window = Window.partitionBy("series", "alone").orderBy("chunk", "piece")
    next_start = F.coalesce("recovered_at", F.lead("started_at").over(series_window))
    return (
        segments.withColumns(
            {
                "new": _is_state_change(series_window) | F.expr("piece > 1"),
                "follows": next_start,
            }
        )
        .withColumn("stretch", F.count_if("new").over(series_window))
        .filter("degraded")
        .groupBy("series", "alone", "stretch")
        .agg(
            F.min_by("first_sample_uri", "chunk").alias("first_sample_uri"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("samples").alias("samples"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.max_by("follows", "chunk").alias("recovered_at"),
        )
        .drop("alone", "stretch")
    )


def _is_state_change(window: WindowSpec) -> Column:
    return ~F.lag("degraded").over(window).eqNullSafe(F.col("degraded"))


def _episodes_within_chunks(chunked: DataFrame) -> DataFrame:
    """Return healthy and degraded segments per series and chunk, numbered from 1 in ``piece``."""
    sample_window = Window.partitionBy("series", "chunk").orderBy("time", "sample_uri")
    segment_window = Window.partitionBy("series", "chunk").orderBy("piece")
    return (
        chunked.withColumn("new", _is_state_change(sample_window))
        .withColumn("piece", F.count_if("new").over(sample_window))
        .groupBy("series", "chunk", "piece", "degraded")
        .agg(
            F.min(F.when(F.col("new"), F.col("sample_uri"))).alias("first_sample_uri"),
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("samples"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("recovered_at", F.lead("started_at").over(segment_window))
    )
