"""Exact quantiles of ``value`` per group, for groups of any size.

Spark's built-in ``percentile`` holds a whole group in one task's memory. This module collects only
groups known to be small, and locates the target ranks in larger groups using cumulative counts.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.groups import (
    aggregate_by,
    dispatch_by_group_size,
    with_chunk_offsets,
    max_group_rows,
    with_ordered_chunks,
)
from driftwatch.operators.joins import lookup_join
from driftwatch.sources.scratch import stage

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    staged: bool = False,
) -> DataFrame:
    """Compute the ``samples`` count and each named quantile per key. Values must not be null.

    Quantile q of n sorted values lies at position ``q * (n - 1)``, linearly interpolated between
    the adjacent values. Set ``staged`` if ``df`` is cheap to read multiple times.
    """

    def compute_by_sorting(small_groups: DataFrame) -> DataFrame:
        quantiles = {
            name: quantile_of_sorted(F.col("sorted"), q)
            for name, q in fractions.items()
        }
        return (
            collect_sorted_values(small_groups, keys)
            .withColumns(quantiles)
            .drop("sorted")
        )

    def compute_by_counting(large_groups: DataFrame) -> DataFrame:
        return _quantiles_by_counting(large_groups, keys, fractions)

    return dispatch_by_group_size(
        df.select(*keys, "value"), keys, compute_by_sorting, compute_by_counting, staged
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], output_col: str, staged: bool = False
) -> DataFrame:
    """Compute the ``samples`` count and the median (as ``output_col``) per key."""
    return exact_quantiles(df, keys, {output_col: 0.5}, staged)


def median_and_mad(
    df: DataFrame, keys: Sequence[str], staged: bool = False
) -> DataFrame:
    """Compute ``samples``, ``median`` and ``mad`` (median absolute deviation) per non-null key."""

    def compute_by_sorting(small_groups: DataFrame) -> DataFrame:
        return (
            collect_sorted_values(small_groups, keys)
            .withColumn("median", quantile_of_sorted(F.col("sorted"), 0.5))
            .withColumn(
                "distances",
                F.expr("sort_array(transform(sorted, v -> abs(v - median)))"),
            )
            .withColumn("mad", quantile_of_sorted(F.col("distances"), 0.5))
            .drop("sorted", "distances")
        )

    def compute_by_counting(large_groups: DataFrame) -> DataFrame:
        medians = stage(_quantiles_by_counting(large_groups, keys, {"median": 0.5}))
        deviations = lookup_join(large_groups, medians, keys).withColumn(
            "value", F.expr("abs(value - median)")
        )
        return _quantiles_by_counting(deviations, [*keys, "median"], {"mad": 0.5})

    return dispatch_by_group_size(
        df.select(*keys, "value"), keys, compute_by_sorting, compute_by_counting, staged
    )


def collect_sorted_values(small_groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``samples`` count and ``sorted`` value array per key. Groups must be small."""
    sorted_values = F.sort_array(F.collect_list("value")).alias("sorted")
    return aggregate_by(
        small_groups, keys, F.count("*").alias("samples"), sorted_values
    )


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )


def quantile_of_sorted(sorted_values: Column, fraction: float) -> Column:
    """Return a quantile of a non-empty sorted array."""
    position = (F.size(sorted_values) - 1) * fraction
    lower, upper = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return _interpolate(lower, upper, position)


def _clamp_to_quantile_ranges(df: DataFrame, fractions: Iterable[float]) -> DataFrame:
    """Clamp each ``value`` outside its ``group``'s quantile ranges to a range boundary.

    A quantile sketch gives a narrow range guaranteed to contain a quantile and its adjacent
    values. Clamping never moves a value across such a range, so the quantiles stay exact, while
    most values become duplicates that partial aggregation combines before the shuffle.
    """
    margin = 2 / SKETCH_ACCURACY + 2 / max_group_rows(df.sparkSession)
    ranks = [
        rank
        for q in sorted(fractions)
        for rank in (max(q - margin, 0.0), min(q + margin, 1.0))
    ]
    approx_bounds = F.percentile_approx("value", ranks, SKETCH_ACCURACY).alias("edges")
    value, bounds = F.col("value"), F.col("edges")
    clamp_exprs = (
        F.when(value <= bounds[i + 1], F.greatest(value, bounds[i]))
        for i in range(0, len(ranks), 2)
    )
    return lookup_join(
        df, stage(df.groupBy("group").agg(approx_bounds)), ["group"]
    ).select("group", F.coalesce(*clamp_exprs, bounds[len(ranks) - 1]).alias("value"))


def _quantiles_by_counting(
    df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from range-partitioned value counts, sorting only the relevant chunks."""
    df = df.select(F.struct(*keys).alias("group"), "value")
    counts = (
        _clamp_to_quantile_ranges(df, fractions.values())
        .groupBy("group", "value")
        .count()
    )
    counts = stage(with_ordered_chunks(counts, "group", "value"))
    chunk_sizes = counts.groupBy("group", "chunk").agg(F.sum("count").alias("size"))

    positions = {
        name: (F.col("total") - 1) * fraction for name, fraction in fractions.items()
    }
    has_target_rank = F.exists(
        F.array(*positions.values()),
        lambda position: position.between(
            F.expr("before - 1"), F.expr("before + size")
        ),
    )
    target_chunks = stage(
        with_chunk_offsets(chunk_sizes, ["group"]).filter(has_target_rank)
    )
    chunk_window = Window.partitionBy("group", "chunk").orderBy("value")
    ranked = lookup_join(counts, target_chunks, ["group", "chunk"]).withColumn(
        "reached", F.col("before") + F.sum("count").over(chunk_window)
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("reached") > rank, F.col("value")))

    quantiles = (
        _interpolate(get_value_at(F.floor(pos)), get_value_at(F.ceil(pos)), pos).alias(
            name
        )
        for name, pos in positions.items()
    )
    return (
        ranked.groupBy("group", "total")
        .agg(*quantiles)
        .select("group.*", F.col("total").alias("samples"), *fractions)
    )
