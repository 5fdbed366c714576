"""Alert coverage reports: skipped samples, missing baselines, and inactive or noisy series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions import moments
from driftwatch.functions.kinds import by_kind, is_any_kind, is_complete
from driftwatch.functions.numbers import finite_or_null, is_finite
from driftwatch.functions.times import time_within
from driftwatch.operators.baselines import HAS_BASELINE, join_entries_as_of
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.samples import (
    PATH_LABELS,
    deduplicate_samples,
    with_path,
    with_series,
    with_time,
)
from driftwatch.series import LATENCY, THROUGHPUT
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES, SAMPLES_AND_BASELINES, auto_partition
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

NOISE_DAYS = 30
NOISE_MIN_SAMPLES = 10
NOISIEST_PER_REGION = 10
COVERAGE_DAYS = 10
# 2^14 registers give a standard error below 1%.
SKETCH_BITS = 14


def high_water_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the watermark and the alert window's pending and skipped counts per test and metric."""
    workspace = Workspace(spark, data_dir, settings)
    keys = ["test", "metric"]
    watermark = F.max(finite_or_null("sample_timestamp")).alias("mark")
    watermarks = stage(workspace.read("prior_alerts").groupBy(keys).agg(watermark))
    # Null out non-key columns outside the window so those rows deduplicate before the shuffle.
    in_window = time_within("time", settings.alert_window)
    masked_cols = (
        F.when(in_window, F.col(name)).alias(name)
        for name in ("sample_uri", "timestamp")
    )
    samples = (
        with_time(workspace.read("raw_samples")).select(*keys, *masked_cols).distinct()
    )
    return (
        lookup_join(samples, watermarks, keys, "left")
        .unionByName(watermarks, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.max("mark").alias("mark"),
            F.count("timestamp").alias("window_samples"),
            F.expr("count_if(timestamp > mark) AS pending_samples"),
        )
        .withColumn("skipped_samples", F.expr("window_samples - pending_samples"))
    )


@auto_partition(SAMPLES_AND_BASELINES)
def unchecked_sample_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily latency and throughput samples by status: evaluated, or why they were skipped."""
    workspace = Workspace(spark, data_dir, settings)
    samples = with_series(
        with_time(workspace.read("raw_samples").filter(is_any_kind()))
    )
    is_valid = is_finite("value") & F.isnotnull("day") & is_complete()
    samples = samples.withColumn("usable", F.coalesce(is_valid, F.lit(False)))
    samples = join_entries_as_of(
        samples, workspace.entries(), settings.baseline_max_age_days
    )
    status = (
        F.when(~F.col("usable"), "unusable")
        .when(F.isnull("first_entry_date"), "no_baseline")
        .when(F.expr("first_entry_date > day"), "baseline_too_young")
        .when(F.isnull("entry_date"), "baseline_expired")
        .when(~F.expr(HAS_BASELINE), "baseline_incomplete")
        .otherwise("judged")
    )
    return (
        deduplicate_samples(
            samples, "run_uri", "day", "test", "metric", status.alias("status")
        )
        .groupBy("day", "test", "metric", "status")
        .agg(F.count("*").alias("samples"), F.count_distinct("run_uri").alias("runs"))
    )


def silent_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each series' active days and longest gap, and whether it has stopped reporting."""
    samples = Workspace(spark, data_dir, settings).samples(settings.up_to_run_day)
    previous_day = F.lag("day").over(Window.partitionBy("series").orderBy("day"))
    return (
        samples.select("series", "day")
        .distinct()
        .withColumn("gap", F.coalesce(F.date_diff("day", previous_day) - 1, F.lit(0)))
        .groupBy("series")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("active_days"),
            F.max("gap").alias("longest_gap_days"),
        )
        .select(
            "series.*",
            "*",
            F.date_diff(F.lit(settings.run_day), "last_day").alias("silent_days"),
            (F.col("last_day") < settings.alert_window.first).alias("silent"),
        )
        .drop("series")
    )


@auto_partition(SAMPLES)
def noisiest_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten series by coefficient of variation per test and sending region.

    These series have wide control limits that can mask regressions.
    """
    lookback = DateRange.before(settings.run_day, NOISE_DAYS)
    samples = Workspace(spark, data_dir, settings).samples(lookback)
    is_valid = (F.col("unit") == by_kind(LATENCY.unit, THROUGHPUT.unit)) & (
        F.col("value") > 0
    )
    rank_window = Window.partitionBy("series.test", "series.sending_region").orderBy(
        F.desc("variation"), "series"
    )
    # Spark pushes the rank limit down to each task before the window shuffle.
    return (
        deduplicate_samples(samples.filter(is_valid), "series", "value")
        .groupBy("series")
        .agg(moments.summarize())
        .filter(moments.count() >= NOISE_MIN_SAMPLES)
        .select(
            "series",
            moments.count().alias("samples"),
            moments.mean().alias("hist_avg"),
            (moments.sample_stddev() / moments.mean()).alias("variation"),
        )
        .withColumn("noise_rank", F.row_number().over(rank_window))
        .filter(F.col("noise_rank") <= NOISIEST_PER_REGION)
        .select("series.*", "noise_rank", "samples", "hist_avg", "variation")
    )


def approx_fleet_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct runs and network paths per test, daily and over a trailing ten-day window.

    Builds daily HyperLogLog sketches and unions them for the ten-day estimates.
    """
    raw_samples = Workspace(spark, data_dir, settings).read("raw_samples")
    samples = with_path(with_time(raw_samples).filter(F.isnotnull("time")))
    has_path = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in PATH_LABELS))
    # Hash first so empty strings are counted; the sketch would otherwise ignore them.
    daily_sketches = samples.groupBy("day", "test").agg(
        F.count("*").alias("sample_rows"),
        F.hll_sketch_agg(F.xxhash64("run_uri"), SKETCH_BITS).alias("runs"),
        F.hll_sketch_agg(F.when(has_path, F.xxhash64(*PATH_LABELS)), SKETCH_BITS).alias(
            "paths"
        ),
    )
    trailing_window = (
        Window.partitionBy("test")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - COVERAGE_DAYS, 0)
    )

    def estimate_trailing_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col).over(trailing_window))

    return daily_sketches.select(
        "day",
        "test",
        "sample_rows",
        F.hll_sketch_estimate("runs").alias("runs"),
        F.hll_sketch_estimate("paths").alias("paths"),
        estimate_trailing_distinct("runs").alias("runs_10d"),
        estimate_trailing_distinct("paths").alias("paths_10d"),
    )
