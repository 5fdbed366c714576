"""Sigma clipping: iteratively remove outliers from each series until convergence."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import moments
from driftwatch.operators.groups import dispatch_by_group_size
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.quantiles import collect_sorted_values
from driftwatch.sources.scratch import stage

_RESULT_SCHEMA = (
    "kept bigint, removed bigint, rounds int, hist_avg double, std_dev double"
)


def sigma_clip(samples: DataFrame, sigmas: float) -> DataFrame:
    """Compute statistics for each ``series`` after sigma clipping.

    Each iteration removes all values more than ``sigmas`` standard deviations from the mean of the
    remaining values. Output columns: ``kept``, ``removed``, ``rounds`` (iterations that removed at
    least one value), ``hist_avg`` and ``std_dev``.
    """
    return dispatch_by_group_size(
        samples.select("series", "value"),
        ["series"],
        lambda small_groups: _clip_in_memory(small_groups, sigmas),
        lambda large_groups: _clip_by_aggregating(large_groups, sigmas),
    )


def _clip_in_memory(samples: DataFrame, sigmas: float) -> DataFrame:
    def clip_values(values: np.ndarray) -> tuple:
        inliers, iterations = values, 0
        while inliers[0] != inliers[-1]:
            mean, stddev = inliers.mean(), inliers.std(ddof=1)
            is_outlier = np.abs(inliers - mean) > sigmas * stddev
            if not is_outlier.any():
                return (
                    len(inliers),
                    len(values) - len(inliers),
                    iterations,
                    mean,
                    stddev,
                )
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return (
            len(inliers),
            len(values) - len(inliers),
            iterations,
            inliers[0],
            0.0 if len(inliers) > 1 else None,
        )

    @F.pandas_udf(_RESULT_SCHEMA)
    def clip_udf(series_values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_values, series_values))

    clipped = collect_sorted_values(samples, ["series"]).withColumn(
        "clipped", clip_udf("sorted")
    )
    return clipped.select("series", "clipped.*")


def _clip_by_aggregating(samples: DataFrame, sigmas: float) -> DataFrame:
    """Clip by iteratively narrowing each series' bounds, as inliers always form a value range."""
    samples = stage(samples)
    state = stage(
        samples.groupBy("series")
        .agg(moments.summarize())
        .withColumns({"samples": moments.count(), "rounds": F.lit(0)})
    )

    def is_outlier(column: str):
        exceeds_threshold = (
            F.abs(F.col(column) - moments.mean()) > sigmas * moments.sample_stddev()
        )
        return F.coalesce(exceeds_threshold, F.lit(False))

    has_outliers = is_outlier("moments.low") | is_outlier("moments.high")
    while not state.where(has_outliers).isEmpty():
        updated_state = (
            lookup_join(samples, state.where(has_outliers), ["series"])
            .where(
                F.expr("value BETWEEN moments.low AND moments.high")
                & ~is_outlier("value")
            )
            .groupBy("series", "samples", (F.col("rounds") + 1).alias("rounds"))
            .agg(moments.summarize())
        )
        state = stage(state.where(~has_outliers).unionByName(updated_state))

    return state.select(
        "series",
        moments.count().alias("kept"),
        (F.col("samples") - moments.count()).alias("removed"),
        "rounds",
        *moments.baseline_columns(),
    )
