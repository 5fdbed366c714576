"""Mean and standard deviation from mergeable summary statistics.

A summary is a struct, by convention named ``moments``: the count ``n``, the sum ``total``, the
sum of squared deviations from the mean ``m2``, the minimum ``low`` and the maximum ``high``.
Samples are pre-aggregated before any shuffle, and longer periods are rolled up from daily summaries.

The minimum and maximum give exact results for a constant series: its mean is its value and its
standard deviation is 0. Otherwise, floating-point error in the mean could trigger a false alert.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MOMENTS_TYPE = "struct<n bigint, total double, m2 double, low double, high double>"


def _moments_struct(
    n: Column, total: Column, m2: Column, low: Column, high: Column
) -> Column:
    return F.struct(
        n.alias("n"),
        total.alias("total"),
        m2.alias("m2"),
        low.alias("low"),
        high.alias("high"),
    ).alias("moments")


def summarize(value: Column | str = "value") -> Column:
    """Aggregate a group's values into a summary, ignoring nulls."""
    n = F.count(value)
    return _moments_struct(
        n, F.sum(value), F.var_pop(value) * n, F.min(value), F.max(value)
    )


def constant_moments(value: Column, frequency: Column | int = 1) -> Column:
    """Build the summary of a single value repeated ``frequency`` times."""
    n = F.lit(frequency).cast("long")
    return _moments_struct(n, value * n, F.lit(0.0), value, value)


def merge(
    summaries: Column | str = "moments", over: WindowSpec | None = None
) -> Column:
    """Aggregate the partial summaries of a group or window frame into one summary.

    The between-group sum of squares, ``sum(n * (partial mean - mean)^2)``, is derived from two
    covariances. This takes one pass and avoids catastrophic cancellation between large squares.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    partial = F.col(summaries) if isinstance(summaries, str) else summaries
    partial_mean = F.try_divide(partial["total"], partial["n"])
    n = apply_window(F.sum(partial["n"]))
    total = apply_window(F.sum(partial["total"]))
    between_m2 = apply_window(F.count(partial_mean)) * (
        apply_window(F.covar_pop(partial["total"], partial_mean))
        - F.try_divide(total, n) * apply_window(F.covar_pop(partial["n"], partial_mean))
    )
    m2 = apply_window(F.sum(partial["m2"])) + F.greatest(between_m2, F.lit(0.0))
    low = apply_window(F.min(partial["low"]))
    high = apply_window(F.max(partial["high"]))
    return _moments_struct(F.coalesce(n, F.lit(0)), total, m2, low, high)


def count(summary: str = "moments") -> Column:
    """Return the number of values in a summary."""
    return F.col(f"{summary}.n")


def mean(summary: str = "moments") -> Column:
    """Return the mean of a summary, or null if it is empty."""
    average = f"try_divide({summary}.total, {summary}.n)"
    return F.expr(f"if({summary}.low = {summary}.high, {summary}.low, {average})")


def sample_stddev(summary: str = "moments") -> Column:
    """Return the sample standard deviation, or null for fewer than two values.

    Overflow gives infinity rather than NaN, since Spark would treat every value as below NaN limits.
    """
    return F.expr(
        f"CASE WHEN {summary}.n < 2 THEN NULL WHEN {summary}.low = {summary}.high THEN 0D"
        f" ELSE nanvl(sqrt({summary}.m2 / ({summary}.n - 1)), double('inf')) END"
    )


def baseline_columns(summary: str = "moments") -> list[Column]:
    """Return the mean and standard deviation, aliased to their baseline column names."""
    return [mean(summary).alias("hist_avg"), sample_stddev(summary).alias("std_dev")]
