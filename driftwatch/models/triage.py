"""Estimate the probability that an alert is a true positive from co-occurring alerts.

A persistent fault causes related alerts: other links in the zone alert at the same time, or the
link alerts again at the same level. Transient noise causes isolated alerts. Co-occurrences are
counted per time bucket to avoid pairwise comparisons.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.numbers import clamp, finite_or_null
from driftwatch.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_bucket
from driftwatch.operators.incidents import LINK_COLUMNS
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.samples import with_time
from driftwatch.series import LATENCY
from driftwatch.sources.scratch import stage

# Knots of the piecewise-linear effect of alert size, defined as log(value / mean).
_SIZE_KNOTS = (0.1, 0.3, 0.6)
_PENALTY = 0.003


def alert_features(alerts: DataFrame) -> DataFrame:
    """Return the earliest ``sample_timestamp`` and a ``features`` array for each ``sample_uri``."""
    numeric_cols = map(
        finite_or_null, ("sample_timestamp", "sample_value", "hist_avg", "std_dev")
    )
    row = F.struct(
        F.isnull(finite_or_null("sample_timestamp")),
        *numeric_cols,
        *LINK_COLUMNS,
        "run_uri",
    )
    earliest = (
        alerts.groupBy("sample_uri")
        .agg(F.min(row).alias("row"))
        .select("sample_uri", "row.*")
    )
    alerts = stage(
        with_time(earliest, "sample_timestamp").select(
            "sample_uri",
            "sample_timestamp",
            "time",
            "run_uri",
            *LINK_COLUMNS,
            _log_ratio(F.col("sample_value"), "hist_avg").alias("size"),
            _log_ratio(F.expr("abs(sample_value - hist_avg)"), "std_dev").alias(
                "sigmas"
            ),
        )
    ).withColumn("size_class", F.round("size", 1))

    cooccurrence_counts = _count_cooccurring_alerts(
        alerts,
        [
            (F.array("s_zone"), 2 * SECONDS_PER_HOUR),
            (F.array("r_zone"), 2 * SECONDS_PER_HOUR),
            (F.array("s_zone"), 2 * SECONDS_PER_DAY),
            (F.array("r_zone"), 2 * SECONDS_PER_DAY),
            (F.array(*LINK_COLUMNS), 2 * SECONDS_PER_HOUR),
            (F.array(*LINK_COLUMNS), 2 * SECONDS_PER_DAY),
            (
                F.array(*LINK_COLUMNS, F.col("size_class").cast("string")),
                2 * SECONDS_PER_DAY,
            ),
            (F.array("run_uri", "test"), SECONDS_PER_HOUR),
        ],
    )
    (
        sender_2h,
        receiver_2h,
        sender_2d,
        receiver_2d,
        link_2h,
        link_2d,
        same_size_2d,
        run_1h,
    ) = (F.get("company", index) for index in range(8))
    size = F.least(F.abs("size"), F.lit(2.0))
    features = [
        (F.col("test") == LATENCY.test).cast("double"),
        F.col("sigmas"),
        size,
        *(F.greatest(size - knot, F.lit(0.0)) for knot in _SIZE_KNOTS),
        F.log1p(F.greatest(sender_2h, receiver_2h) - link_2h),
        F.log(F.greatest(sender_2h / sender_2d, receiver_2h / receiver_2d)),
        F.log(F.greatest(sender_2d, receiver_2d)),
        *map(F.log, (link_2h, link_2d, same_size_2d, run_1h)),
    ]
    imputed_features = F.array(
        *(F.coalesce(feature, F.lit(0.0)) for feature in features)
    )
    return alerts.join(cooccurrence_counts, "sample_uri", "left").select(
        "sample_uri", "sample_timestamp", imputed_features.alias("features")
    )


def score_alerts(alerts: DataFrame, in_training: Column) -> DataFrame:
    """Add ``score`` from a logistic regression of ``label`` on ``features`` in the training rows."""
    alerts = alerts.withColumn("features", array_to_vector("features"))
    training = alerts.filter(in_training)
    if training.select("label").distinct().count() < 2:
        return alerts.withColumn("score", F.lit(0.5))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_PENALTY, predictionCol="score"
    )
    return regression.fit(training).transform(alerts)


def _log_ratio(numerator: Column, denominator: str) -> Column:
    return F.coalesce(
        clamp(F.log(F.try_divide(numerator, denominator)), -7.0, 7.0), F.lit(0.0)
    )


def _count_cooccurring_alerts(
    alerts: DataFrame, groupings: Sequence[tuple[Column, int]]
) -> DataFrame:
    """Return the count array ``company`` per alert: for each (key, bucket seconds) grouping, the
    number of alerts with the same key in the alert's time bucket and the two adjacent ones.
    """
    buckets = (
        F.struct(
            key.alias("key"),
            F.lit(seconds).alias("span"),
            time_bucket("time", seconds).alias("slot"),
        )
        for key, seconds in groupings
    )
    alert_buckets = (
        alerts.filter(F.isnotnull("time"))
        .select("sample_uri", F.posexplode(F.array(*buckets)).alias("circle", "place"))
        .select("sample_uri", "circle", "place.*")
    )
    adjacent_window = (
        Window.partitionBy("key", "span").orderBy("slot").rangeBetween(-1, 1)
    )
    counts = alert_buckets.groupBy("key", "span", "slot").count()
    counts = counts.withColumn("count", F.sum("count").over(adjacent_window))
    ordered_counts = F.sort_array(F.collect_list(F.struct("circle", "count")))
    return (
        lookup_join(alert_buckets, counts, ["key", "span", "slot"])
        .groupBy("sample_uri")
        .agg(ordered_counts["count"].alias("company"))
    )
