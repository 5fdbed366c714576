"""Grouped operations for skewed data, where a group may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.operators.joins import lookup_join
from driftwatch.sources.scratch import stage

MAX_GROUP_ROWS_OPTION = "spark.driftwatch.maxGroupRows"

Step = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may hold in memory."""
    return int(spark.conf.get(MAX_GROUP_ROWS_OPTION, "100000"))


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, tuned for sort-based aggregates (lists, struct min/max).

    Series keys share string prefixes and are slow to compare. Prepending a hash to the grouping
    keys resolves nearly every comparison with a single integer.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_step: Step,
    large_step: Step,
    staged: bool = False,
) -> DataFrame:
    """Route each group to one of two equivalent transformations based on its row count.

    ``small_step`` may collect a group in memory, as it only receives groups of at most
    `max_group_rows` rows. ``large_step`` must distribute each group across tasks, and is skipped
    if no group exceeds that limit. Set ``staged`` if ``df`` is cheap to read multiple times.
    """
    # Groups with colliding hashes are counted together, which can only overestimate their size.
    hashed = df.withColumn("_group", F.xxhash64(*keys))
    if not staged:
        hashed = stage(hashed)
    group_sizes = hashed.groupBy("_group").count()
    oversized = stage(
        group_sizes.filter(F.col("count") > max_group_rows(df.sparkSession))
    )
    if oversized.isEmpty():
        return small_step(hashed.drop("_group"))
    small_groups, large_groups = (
        lookup_join(hashed, oversized, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small_step(small_groups).unionByName(large_step(large_groups))


def with_ordered_chunks(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition rows into chunks of roughly equal size and add the partition ID as ``chunk``.

    A window partitioned by key and chunk then fits in one partition, even for a hot key. Range
    boundaries are sampled, so stage the result if it will be read more than once.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        "chunk", F.spark_partition_id()
    )


def with_chunk_offsets(chunk_sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``before``, the cumulative ``size`` of a key's preceding chunks, and its ``total``."""
    key_window = Window.partitionBy(*keys)
    running_total = F.sum("size").over(key_window.orderBy("chunk"))
    return chunk_sizes.withColumns(
        {
            "before": running_total - F.col("size"),
            "total": F.sum("size").over(key_window),
        }
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a per-key ``row_number()`` to file-backed rows without shuffling a key to a single task.

    Rows are numbered within each chunk, then offset by the sizes of the key's preceding chunks.
    """
    # Use the input position as a tiebreaker so that tied rows can be split across partitions.
    sort_cols = [*keys, *order_cols, "_place"]
    indexed = df.withColumn("_place", F.monotonically_increasing_id())
    chunked = stage(
        with_ordered_chunks(indexed, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_group", F.struct(*keys))
    chunk_sizes = chunked.groupBy("_group", "chunk").agg(
        F.count("*").alias("size"), F.min("_place").alias("start")
    )
    offsets = with_chunk_offsets(chunk_sizes, ["_group"]).selectExpr(
        "_group", "chunk", "before - start + 1 AS _shift"
    )
    with_offsets = lookup_join(chunked, offsets, ["_group", "chunk"])
    return with_offsets.select(*df.columns, F.expr("_place + _shift").alias(output_col))
