"""Detectors for anomalies the standard check misses: masked spikes, drift and level shifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions import moments
from driftwatch.functions.kinds import by_kind
from driftwatch.functions.limits import Limits
from driftwatch.functions.times import dates_between
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.quantiles import median_and_mad
from driftwatch.operators.samples import deduplicate_samples
from driftwatch.operators.trends import (
    detect_cusum_alarms,
    compute_ewma,
    detect_level_shifts,
    collect_daily_series,
)
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES, auto_partition
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826
ROBUST_MIN_HISTORY = 5
WEEK_MIN_SAMPLES, WEEK_MIN_T_SCORE = 3, 3
WARM_UP_DAYS = 7
CUSUM_SLACK, CUSUM_LIMIT = 0.025, 0.25
EWMA_WEIGHT = 0.2
SHIFT_MIN_DAYS = 3
SHIFT_MAX_ERROR_SHARE = 0.5
SHIFT_MIN_CHANGE = 0.1


@auto_partition(SAMPLES)
def robust_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect outliers in the alert window using median and MAD, which are robust to past spikes."""
    alert_window = settings.alert_window
    date_range = DateRange(
        alert_window.history(settings.history_days).first, alert_window.last
    )
    samples = Workspace(spark, data_dir, settings).samples(date_range)
    samples = stage(deduplicate_samples(samples, "series", "day", "value"))

    baseline_dates = dates_between(
        F.date_add("day", 1), F.date_add("day", settings.history_days), alert_window
    )
    history = samples.select("series", "value", F.explode(baseline_dates).alias("day"))
    baselines = median_and_mad(history, ["series", "day"], staged=True)
    limits = Limits.per_kind(settings)
    abs_deviation = F.expr("abs(value - median)")
    return (
        lookup_join(
            samples.filter(F.col("day") >= alert_window.first),
            baselines,
            ["series", "day"],
        )
        .filter(F.col("samples") >= ROBUST_MIN_HISTORY)
        .filter(abs_deviation > MAD_TO_SIGMA * limits.sigmas * F.col("mad"))
        .filter(abs_deviation > limits.margin * F.abs("median"))
        .selectExpr(
            "sample_uri",
            "series.*",
            "value",
            "if(value > median, 'above', 'below') AS side",
            "samples AS history_samples",
            "median AS hist_median",
            "mad AS hist_mad",
        )
    )


@auto_partition(SAMPLES)
def weekly_regressions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect week-over-week regressions per series using Welch's t statistic."""
    samples = Workspace(spark, data_dir, settings).samples(
        DateRange.ending(settings.run_day, 14)
    )
    in_last_week = F.col("day") >= DateRange.ending(settings.run_day, 7).first
    weekly_stats = (
        deduplicate_samples(samples, "series", "day", "value")
        .groupBy("series")
        .agg(
            moments.summarize(F.when(~in_last_week, F.col("value"))).alias("before"),
            moments.summarize(F.when(in_last_week, F.col("value"))).alias("after"),
        )
        .filter(
            F.least(moments.count("before"), moments.count("after")) >= WEEK_MIN_SAMPLES
        )
    )
    before_mean = moments.mean("before")
    after_mean = moments.mean("after")
    degradation = by_kind(after_mean - before_mean, before_mean - after_mean)
    standard_error = F.sqrt(
        sum(
            F.try_divide(moments.sample_stddev(week) ** 2, moments.count(week))
            for week in ("before", "after")
        )
    )
    return (
        weekly_stats.filter(
            (before_mean > 0) & (degradation > WEEK_MIN_T_SCORE * standard_error)
        )
        .filter(degradation > Limits.per_kind(settings).margin * before_mean)
        .select(
            "series.*",
            moments.count("before").alias("before_samples"),
            moments.count("after").alias("after_samples"),
            before_mean.alias("before_avg"),
            after_mean.alias("after_avg"),
            F.try_divide(degradation, standard_error).alias("t_score"),
        )
    )


@auto_partition(SAMPLES)
def cusum_drift_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect gradual degradation that a rolling baseline hides, using a CUSUM of daily deviations."""
    daily_series = collect_daily_series(
        Workspace(spark, data_dir, settings).samples(settings.up_to_run_day)
    )
    alarms = detect_cusum_alarms(daily_series, WARM_UP_DAYS, CUSUM_SLACK, CUSUM_LIMIT)
    return alarms.select("series.*", "day", "daily_value", "target", "score")


@auto_partition(SAMPLES)
def ewma_control_chart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each daily median against the exponentially weighted mean and variance of prior days."""
    daily_series = collect_daily_series(
        Workspace(spark, data_dir, settings).samples(settings.up_to_run_day)
    )
    limits = Limits.per_kind(settings)
    abs_deviation = F.expr("abs(daily_value - prior_level)")
    is_breach = (
        (F.col("position") >= WARM_UP_DAYS)
        & (abs_deviation > limits.margin * F.abs("prior_level"))
        & (abs_deviation > limits.sigmas * F.sqrt("prior_variance"))
    )
    ewma = compute_ewma(daily_series, EWMA_WEIGHT)
    return ewma.select(
        "series.*", "day", "daily_value", "level", is_breach.alias("breach")
    )


@auto_partition(SAMPLES)
def level_shift_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect the dates of sustained level shifts in each series and flag the regressions."""
    daily_series = collect_daily_series(
        Workspace(spark, data_dir, settings).samples(settings.up_to_run_day)
    )
    shifts = detect_level_shifts(
        daily_series, SHIFT_MIN_DAYS, SHIFT_MAX_ERROR_SHARE, SHIFT_MIN_CHANGE
    )
    is_regression = by_kind(
        F.expr("after_avg > before_avg"), F.expr("after_avg < before_avg")
    )
    return shifts.select(
        "series.*", "shift_day", "before_avg", "after_avg", is_regression.alias("worse")
    )
