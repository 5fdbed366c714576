"""Trend and change-point detection on daily time series.

The detectors take one row per series, holding an array of its daily medians. The array size is
bounded by the number of days, regardless of how many samples the series has.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.kinds import by_kind
from driftwatch.operators.groups import aggregate_by
from driftwatch.operators.quantiles import exact_median, quantile_of_sorted
from driftwatch.operators.samples import deduplicate_samples


def collect_daily_series(samples: DataFrame) -> DataFrame:
    """Collect each ``series`` into a ``days`` array of (``day``, ``daily_value``), oldest first."""
    deduplicated = deduplicate_samples(samples, "series", "day", "value")
    daily_medians = exact_median(deduplicated, ["series", "day"], "daily_value")
    days = F.sort_array(F.collect_list(F.struct("day", "daily_value")))
    return aggregate_by(daily_medians, ["series"], days.alias("days"))


def detect_cusum_alarms(
    daily_series: DataFrame, warm_up_days: int, slack: float, threshold: float
) -> DataFrame:
    """Return the days on which a series' CUSUM of relative degradation exceeds ``threshold``.

    The ``target`` is the median of the warm-up days. Each later day adds its degradation minus
    ``slack`` to ``score``, which is floored at 0 and reset after an alarm.
    """
    warm_up_values = F.sort_array(F.slice("days.daily_value", 1, warm_up_days))
    target = F.col("target")

    def update_cusum(state: Column, point: Column) -> Column:
        degradation = by_kind(1, -1) * ((point["daily_value"] - target) / target)
        score = F.greatest(F.lit(0.0), state["score"] + degradation - slack)
        alarms = F.array_append(state["alarms"], point.withField("score", score))
        reset_state = F.struct(F.lit(0.0).alias("score"), alarms.alias("alarms"))
        return F.when(score > threshold, reset_state).otherwise(
            state.withField("score", score)
        )

    initial_state = F.expr(
        "named_struct('score', 0D, 'alarms',"
        " cast(array() AS array<struct<day date, daily_value double, score double>>))"
    )
    monitored_days = F.slice("days", warm_up_days + 1, F.size("days"))
    return (
        daily_series.where(F.size("days") > warm_up_days)
        .withColumn("target", quantile_of_sorted(warm_up_values, 0.5))
        .where(target > 0)
        .select(
            "series",
            "target",
            F.inline(
                F.aggregate(monitored_days, initial_state, update_cusum)["alarms"]
            ),
        )
    )


def compute_ewma(daily_series: DataFrame, alpha: float) -> DataFrame:
    """Return one row per series and day with the exponentially weighted moving average (EWMA).

    ``level`` includes the day's value, while ``prior_level`` and ``prior_variance`` hold the state
    before that update. ``position`` is the zero-based index of the day.
    """

    def update_ewma(states: Column, value: Column) -> Column:
        previous = F.element_at(states, -1)
        delta = value - previous["level"]
        level = previous["level"] + alpha * delta
        variance = (1 - alpha) * (previous["variance"] + alpha * (delta * delta))
        return F.array_append(
            states, F.struct(level.alias("level"), variance.alias("variance"))
        )

    # Seed with the first value so that the first update leaves level and variance unchanged.
    state_type = "struct<level double, variance double>"
    initial_states = F.expr(
        f"cast(array(struct(days[0].daily_value, 0D)) AS array<{state_type}>)"
    )
    return (
        daily_series.withColumn(
            "states", F.aggregate("days.daily_value", initial_states, update_ewma)
        )
        .select("series", "states", F.posexplode("days").alias("position", "today"))
        .selectExpr(
            "series",
            "position",
            "today.*",
            "states[position + 1].level AS level",
            "states[position].level AS prior_level",
            "states[position].variance AS prior_variance",
        )
    )


def detect_level_shifts(
    daily_series: DataFrame,
    min_days: int,
    max_error_ratio: float,
    min_relative_change: float,
) -> DataFrame:
    """Detect level shifts by binary segmentation: ``shift_day``, ``before_avg`` and ``after_avg``.

    Each segment is split at the point that minimises the squared error, with at least ``min_days``
    on each side. The split is accepted if less than ``max_error_ratio`` of the error remains and
    the relative change in mean exceeds ``min_relative_change``. Both sides are split recursively.
    """

    def find_change_points(values: np.ndarray) -> list[dict]:
        change_points, segments = [], [(0, len(values))]
        while segments:
            start, end = segments.pop()
            if end - start < 2 * min_days:
                continue
            centred = values[start:end] - values[start:end].mean()
            left_sizes = np.arange(min_days, len(centred) - min_days + 1)
            gains = (
                centred.cumsum()[left_sizes - 1] ** 2
                * len(centred)
                / (left_sizes * (len(centred) - left_sizes))
            )
            # Treat gains that differ only by floating-point noise as ties and pick the earliest.
            best_idx = np.argmax(gains >= gains.max() * (1 - 1e-13))
            split = start + int(left_sizes[best_idx])
            squared_error = centred @ centred
            before_avg = values[start:split].mean()
            after_avg = values[split:end].mean()
            has_sufficient_gain = (
                squared_error - gains[best_idx] < max_error_ratio * squared_error
            )
            if has_sufficient_gain and abs(
                after_avg - before_avg
            ) > min_relative_change * abs(before_avg):
                change_points.append(
                    {
                        "position": split,
                        "before_avg": before_avg,
                        "after_avg": after_avg,
                    }
                )
                segments += [(start, split), (split, end)]
        return change_points

    @F.pandas_udf("array<struct<position int, before_avg double, after_avg double>>")
    def find_change_points_udf(series_values: pd.Series) -> pd.Series:
        return series_values.map(find_change_points)

    return daily_series.select(
        "series", "days", F.inline(find_change_points_udf("days.daily_value"))
    ).selectExpr("series", "days[position].day AS shift_day", "before_avg", "after_avg")
