"""Join helpers for data with skewed join keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.sources.scratch import stage

HOT_KEY_FRACTION = 0.001
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 4
# The Bloom filter is capped at 64 MB. Beyond 32 million keys, its false positive rate increases.
BLOOM_KEYS_PER_WORD, BLOOM_MAX_WORDS = 4, 1 << 23


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a ``lookup`` that has few rows per key.

    The lookup grows with the data, so no broadcast hint is used; Spark broadcasts it if it is
    small enough. Otherwise both sides are shuffled, and hot keys are spread across tasks by
    adaptive query execution (AQE) if the session supports it, or else by salting.

    AQE only splits a skewed join whose shuffles are not shared with another operator, such as a
    preceding or following aggregation on the same keys. Adding a hash of the keys to the join keys
    gives the join its own shuffles and a cheap leading sort column.
    """
    key_hash = F.xxhash64(*keys)
    df, lookup = df.withColumn("_route", key_hash), lookup.withColumn(
        "_route", key_hash
    )
    if is_skew_join_enabled(df.sparkSession):
        return df.join(lookup, ["_route", *keys], how).drop("_route")

    is_hot_key = F.col("_route").isin(
        df.freqItems(["_route"], HOT_KEY_FRACTION).first()[0]
    )
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Unlike a random salt, one derived from these columns is deterministic across task retries.
    salt_cols = [
        name for name, data_type in df.dtypes if data_type in ("bigint", "timestamp")
    ]
    salt = F.when(
        is_hot_key, F.pmod(F.hash(F.spark_partition_id(), *salt_cols), num_salts)
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), ["_route", "_salt", *keys], how)
        .drop("_route", "_salt")
    )


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed shuffle partitions."""
    get_conf = spark.conf.get
    is_enabled = all(
        get_conf(name).lower() == "true"
        for name in (
            "spark.sql.adaptive.enabled",
            "spark.sql.adaptive.skewJoin.enabled",
        )
    )
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    has_accurate_sizes = (
        int(get_conf("spark.sql.shuffle.partitions")) <= compression_threshold
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return is_enabled and has_accurate_sizes


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``. Both sides may have duplicate keys."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def semi_join_large_table(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``large_df`` by the keys of ``small_df`` like `semi_join`, avoiding a full shuffle.

    The keys are staged so that Spark knows their size and broadcasts them if they fit. Otherwise,
    a Bloom filter removes nearly all non-matching rows before the join.
    """
    distinct_keys = stage(small_df.select(*keys).distinct())
    size_bytes = (
        distinct_keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if size_bytes > large_df.sparkSession._jconf.autoBroadcastJoinThreshold():
        large_df = large_df.filter(_bloom_filter(distinct_keys))
    return lookup_join(large_df, distinct_keys, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``. Assumes ``df`` has unique keys."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti").select(
        df.columns
    )


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the key is in ``other``. Both sides may have duplicate keys."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    joined = lookup_join(df, flagged_keys, keys, "left")
    return joined.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def _bloom_filter(distinct_keys: DataFrame) -> Column:
    """Build a membership predicate with rare false positives. A key sets four bits in one word."""
    num_words = min(distinct_keys.count() // BLOOM_KEYS_PER_WORD + 1, BLOOM_MAX_WORDS)
    hash_sql = f"xxhash64({', '.join(distinct_keys.columns)})"
    word_index = F.expr(f"int(({hash_sql} >>> 24) % {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"(1L << int({hash_sql} >> {shift} & 63))" for shift in range(0, 24, 6)
        )
    )

    nonzero_words = (
        distinct_keys.groupBy(word_index.alias("place"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_df = distinct_keys.sparkSession.createDataFrame(pa.table({"words": [words]}))
    return F.get(bitset_df.scalar(), word_index).bitwiseAND(bitmask) == bitmask
