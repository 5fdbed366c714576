"""Machine learning jobs based on operator reviews, peer series, and each series' history."""

from datetime import timedelta
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions.kinds import by_kind
from driftwatch.functions.numbers import clamp, finite_or_null
from driftwatch.functions.times import SECONDS_PER_DAY, day_start
from driftwatch.models.forecast import fit_curves, with_forecast
from driftwatch.models.joint_anomalies import joint_score, estimate_covariance
from driftwatch.models.peers import RUN_MEASURES, run_scores
from driftwatch.models.provisional import predict_levels
from driftwatch.models.triage import alert_features, score_alerts
from driftwatch.operators.baselines import to_baseline_entries
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.quantiles import exact_median
from driftwatch.operators.samples import deduplicate_samples
from driftwatch.series import KINDS, LATENCY, THROUGHPUT
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources.alert_log import ALERT_KEY
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

TRIED_SIGMAS = (4, 5, 6, 8, 10, 15, 20, 30, 50)
HELD_OUT_DAYS = 14
FORECAST_MIN_SAMPLES = 5
SHAPE_WEEKS, SHAPE_CLUSTERS = 6, 6
SINGLE_SCORE_LIMIT, JOINT_SCORE_LIMIT = 4, 3


def review_threshold_tuning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall on reviewed alerts for each candidate sigma threshold."""
    workspace = Workspace(spark, data_dir, settings)
    abs_deviation = F.abs(finite_or_null("sample_value") - finite_or_null("hist_avg"))
    std_dev = finite_or_null("std_dev")
    exceeds_threshold = F.array(
        *(F.count_if(abs_deviation > k * std_dev) > 0 for k in TRIED_SIGMAS)
    )
    return (
        lookup_join(
            workspace.read("prior_alerts"),
            _get_review_labels(workspace),
            ["sample_uri"],
        )
        .groupBy(*ALERT_KEY, "label")
        .agg(
            F.map_from_arrays(F.lit(list(TRIED_SIGMAS)), exceeds_threshold).alias(
                "kept_at"
            )
        )
        .select("test", "metric", "label", F.explode("kept_at").alias("k", "kept"))
        .groupBy("test", "metric", "k")
        .agg(
            F.expr("count_if(kept AND label = 1) AS real_kept"),
            F.expr("count_if(kept AND label = 0) AS noise_kept"),
            F.expr("count_if(NOT kept AND label = 1) AS real_lost"),
        )
        .selectExpr(
            "*",
            "try_divide(real_kept, real_kept + noise_kept) AS precision_rate",
            "try_divide(real_kept, real_kept + real_lost) AS recall_rate",
        )
    )


def alert_triage_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every stored alert by how likely operators are to label it a true positive.

    Labelled alerts from the last two weeks are held out as the ``test`` split for evaluation.
    """
    workspace = Workspace(spark, data_dir, settings)
    holdout_start = day_start(DateRange.ending(settings.run_day, HELD_OUT_DAYS).first)
    data_split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("sample_timestamp") < holdout_start, "train")
        .otherwise("test")
    )
    alerts = stage(
        alert_features(workspace.read("prior_alerts"))
        .join(_get_review_labels(workspace), "sample_uri", "left")
        .withColumn("data_split", data_split)
    )
    scored = score_alerts(alerts, in_training=F.col("data_split") == "train")
    return scored.select("sample_uri", "label", "data_split", "score")


def provisional_baseline_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a baseline for each series that has recent samples but no usable baseline.

    The prediction uses only the baseline tables; the observed median is included for comparison.
    """
    workspace = Workspace(spark, data_dir, settings)
    series_with_baseline = (
        workspace.entries()
        .filter(
            (F.col("entry_date") >= settings.oldest_baseline_day)
            & F.isnotnull("hist_avg")
        )
        .select("series")
        .distinct()
    )
    recent = workspace.samples(
        DateRange.ending(settings.run_day, settings.history_days + 1)
    )
    unmatched_samples = deduplicate_samples(
        lookup_join(recent, series_with_baseline, ["series"], "left_anti"),
        "series",
        "value",
    )
    target_series = exact_median(
        unmatched_samples, ["series"], "observed_median"
    ).withColumn("kind", by_kind(LATENCY.name, THROUGHPUT.name))
    entries = (
        to_baseline_entries(workspace.read(kind.baseline_table), kind).withColumn(
            "kind", F.lit(kind.name)
        )
        for kind in KINDS
    )
    predictions = predict_levels(target_series, reduce(DataFrame.unionByName, entries))
    return predictions.select("series.*", "samples", "observed_median", "predicted_avg")


def series_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast a value and prediction interval for each sample in the alert window.

    Each series is fitted on all its samples before the window, weighted towards recent ones.
    ``naive``, the median of the last ``history_days`` before the window, is the benchmark forecast.
    """
    window_start = settings.alert_window.first
    samples = Workspace(spark, data_dir, settings).samples(settings.up_to_run_day)
    offset_days = (F.col("timestamp") - day_start(window_start)) / SECONDS_PER_DAY
    samples = stage(
        deduplicate_samples(samples, "series", "day", offset_days.alias("age"), "value")
    )

    history = samples.filter(F.col("day") < window_start)
    recent_history = history.filter(
        F.col("day") >= window_start - timedelta(settings.history_days)
    )
    eligible_series = exact_median(
        recent_history, ["series"], "naive", staged=True
    ).filter(F.col("samples") >= FORECAST_MIN_SAMPLES)
    models = eligible_series.join(fit_curves(history), "series")
    window_samples = lookup_join(
        samples.filter(F.col("day") >= window_start), models, ["series"]
    )
    return with_forecast(window_samples).select(
        "sample_uri", "value", "naive", "expected", "range_low", "range_high"
    )


def series_behaviour_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster series with similar trends over the last six weeks using k-means.

    The features are each week's median divided by the six-week median, clamped to [0.5, 2].
    """
    date_range = DateRange.ending(settings.run_day, 7 * SHAPE_WEEKS)
    samples = (
        Workspace(spark, data_dir, settings).samples(date_range).filter("value > 0")
    )
    week = F.floor(F.date_diff("day", F.lit(date_range.first)) / 7) + 1
    # Assign each sample to its own week and to week 0, which represents the full date range.
    weekly_samples = stage(
        deduplicate_samples(samples, "series", "day", "value").drop("sample_uri")
    ).withColumn("week", F.explode(F.array(F.lit(0), week)))
    weekly_ratios = {
        f"week{week_number}": clamp(F.col(str(week_number)) / F.col("0"), 0.5, 2.0)
        for week_number in range(1, SHAPE_WEEKS + 1)
    }
    series_features = stage(
        exact_median(weekly_samples, ["series", "week"], "median", staged=True)
        .groupBy("series")
        .pivot("week", list(range(SHAPE_WEEKS + 1)))
        .max("median")
        .dropna()
        .withColumns(weekly_ratios)
        .select("series.*", *weekly_ratios)
    )
    if series_features.isEmpty():
        return series_features.withColumn("cluster_id", F.lit(0))
    vectors = series_features.withColumn(
        "features", array_to_vector(F.array(*weekly_ratios))
    )
    k_means = KMeans(k=SHAPE_CLUSTERS, maxIter=100, seed=1, predictionCol="cluster_id")
    return k_means.fit(vectors).transform(vectors).drop("features")


def run_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a multivariate anomaly score for each run from its latency, throughput and runtime.

    A run's score for a measure is the median robust z-score of its samples' log values relative to
    their peers. ``anomaly_score`` evaluates these scores jointly: a slow run with high throughput
    is more anomalous than a slow run with low throughput. ``odd_as_whole`` flags runs that exceed
    the joint threshold even though no individual score exceeds its limit. Every run has a row;
    runs with no scorable samples have null scores and both flags set to false.
    """
    runs = stage(run_scores(Workspace(spark, data_dir, settings).read("raw_samples")))
    within_limits = (
        F.greatest(*map(F.abs, RUN_MEASURES), F.lit(0)) <= SINGLE_SCORE_LIMIT
    )
    covariance = estimate_covariance(runs.filter(within_limits), list(RUN_MEASURES))
    scored = runs.withColumn(
        "anomaly_score", joint_score(list(RUN_MEASURES), covariance)
    )
    return scored.withColumns(
        {
            "breaks_single_limit": ~within_limits,
            "odd_as_whole": within_limits
            & (F.zeroifnull("anomaly_score") > JOINT_SCORE_LIMIT),
        }
    )


def _get_review_labels(workspace: Workspace) -> DataFrame:
    """Return the latest conclusive review ``label`` per ``sample_uri``: 1 for real, 0 for noise."""
    return (
        workspace.read("alert_reviews")
        .filter(F.col("is_real").isin(0, 1))
        .groupBy("sample_uri")
        .agg(F.max_by("is_real", F.struct("reviewed_at", "review_id")).alias("label"))
    )
