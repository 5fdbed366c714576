"""Forecast a series from its level, a linear trend and daily seasonality.

Spark aggregates the history to one row per series and hour, so each fit uses a bounded number of
points regardless of the sample count. ``age`` is the time in days from the start of the forecast,
and is negative for historical samples.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.groups import aggregate_by

# Prior scales of the level offset, trend per day and two seasonal terms, relative to the level.
_PRIOR_SPREADS = (30.0, 0.004, 0.015, 0.015)
_HALF_LIFE_DAYS = 14
_OUTLIER_SIGMAS = 2.5
_REWEIGHTINGS = 6
# Wider than a normal distribution's 1.64, since spikes make up much of the 10% outside the interval.
_RANGE_SIGMAS = 2.5


def fit_curves(history: DataFrame) -> DataFrame:
    """Fit a ``curve`` struct for each ``series`` from samples with ``age`` and ``value``."""

    def fit_curve(ages: np.ndarray, medians: np.ndarray, iqrs: np.ndarray) -> tuple:
        centre = np.median(medians[-7:])
        scale = abs(centre) or 1.0
        y = np.clip((medians - centre) / scale, -1e6, 1e6)
        # Estimate noise from first differences, which are robust to level shifts and drift.
        noise = max(1.0484 * np.median(np.abs(np.diff(y))) if len(y) > 1 else 0, 1e-6)
        phase = 2 * np.pi * ages
        design = np.column_stack(
            [np.ones_like(ages), ages, np.sin(phase), np.cos(phase)]
        )
        prior = np.diag((noise / np.array(_PRIOR_SPREADS)) ** 2)
        recency_weights = 2 ** (ages / _HALF_LIFE_DAYS)
        coefficients = np.zeros(4)
        for _ in range(_REWEIGHTINGS):
            residuals = (y - design @ coefficients) / (_OUTLIER_SIGMAS * noise)
            weighted_design_t = design.T * (recency_weights / (1 + residuals**2) ** 2)
            coefficients = np.linalg.solve(
                weighted_design_t @ design + prior, weighted_design_t @ y
            )
        level, trend, sine, cosine = coefficients * scale
        sigma = math.hypot(noise * scale, np.median(iqrs) / 1.349)
        return centre + level, trend, sine, cosine, sigma

    @F.pandas_udf(
        "level double, trend double, sine double, cosine double, sigma double"
    )
    def fit_curve_udf(
        ages: pd.Series, medians: pd.Series, iqrs: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(map(fit_curve, ages, medians, iqrs))

    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    hourly_stats = F.struct(
        F.avg("age").alias("age"),
        quartiles[1].alias("median"),
        (quartiles[2] - quartiles[0]).alias("spread"),
    )
    bucketed = history.withColumn("slot", F.floor(F.col("age") * 24))
    hourly = aggregate_by(bucketed, ["series", "slot"], hourly_stats.alias("hour"))
    per_series = aggregate_by(
        hourly, ["series"], F.sort_array(F.collect_list("hour")).alias("hours")
    )
    curve = fit_curve_udf("hours.age", "hours.median", "hours.spread")
    return per_series.select("series", curve.alias("curve"))


def with_forecast(df: DataFrame) -> DataFrame:
    """Add ``expected`` and a 90% prediction interval to rows with ``curve`` and ``age``."""
    expected = F.expr(
        "curve.level + curve.trend * age"
        " + curve.sine * sin(2 * pi() * age) + curve.cosine * cos(2 * pi() * age)"
    )
    half_width = _RANGE_SIGMAS * F.col("curve.sigma")
    return df.withColumns(
        {
            "expected": expected,
            "range_low": expected - half_width,
            "range_high": expected + half_width,
        }
    )
