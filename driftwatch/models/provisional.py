"""Predict the level of a series from the baselines of similar series.

The log level is modelled as a sum of effects: region pair, zone pair, machine type, IP type, thread
count and some of their interactions. Unseen categories have zero effect, so the prediction falls
back on the known ones.

Ridge regression fits the effects down to region pairs, with one coefficient each, since regions and
machine types have low cardinality. There are about as many zone effects as series, so those stay in
DataFrames, as shrunken means of the residuals from the coarser effects.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.numbers import clamp
from driftwatch.operators.groups import aggregate_by
from driftwatch.operators.joins import lookup_join
from driftwatch.sources.scratch import stage

_TRAITS = {
    "reach": (
        "CASE WHEN series.sending_zone = series.receiving_zone THEN 'zone'"
        " WHEN series.sending_region = series.receiving_region THEN 'region' ELSE 'far' END"
    ),
    "regions": "sort_array(array(series.sending_region, series.receiving_region))",
    "zones": "sort_array(array(series.sending_zone, series.receiving_zone))",
    "machine": "series.machine_type",
    "ip": "series.ip_type",
    "threads": "series.sending_thread_count",
}
# Throughput is limited by machine type on short links, and by distance and thread count on long ones.
_EFFECTS = (
    ("reach",),
    ("reach", "threads"),
    ("reach", "ip"),
    ("reach", "machine"),
    ("reach", "machine", "threads"),
    ("regions",),
    ("regions", "threads"),
)
_ZONE_EFFECTS = (("zones",), ("zones", "machine"))
# Weight of the prior that shrinks each effect towards 0, as a pseudo-count of series.
_PRIOR_SERIES = 0.5
# The regression stops only when the relative loss improvement falls below this tolerance.
_TOLERANCE, _NO_LIMIT = 1e-5, 2**31 - 1
_MAX_LOG_LEVEL = 700.0


def predict_levels(targets: DataFrame, entries: DataFrame) -> DataFrame:
    """Train on ``entries`` and add ``predicted_avg`` to rows with a ``kind`` and a ``series``.

    A series with its own entries, even stale ones or those for another range, is predicted from
    them. The prediction is null only for a kind without any positive ``hist_avg``.
    """
    median_log_level = F.percentile_approx(F.log("hist_avg"), 0.5).alias("level")
    levels = stage(
        aggregate_by(
            entries.filter("hist_avg > 0"), ["kind", "series"], median_log_level
        )
    )
    kind_stats = levels.groupBy("kind").agg(F.avg("level"), F.count("*")).collect()
    if not kind_stats:
        return targets.withColumn("predicted_avg", F.lit(None).cast("double"))
    kind_mean = F.coalesce(
        *(F.when(F.col("kind") == kind, level) for kind, level, _ in kind_stats)
    )
    num_series = sum(count for _, _, count in kind_stats)

    training = _with_features(levels).withColumn("label", F.col("level") - kind_mean)
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_NO_LIMIT
    )
    regression = LinearRegression(
        fitIntercept=False,
        standardization=False,
        regParam=_PRIOR_SERIES / num_series,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=_NO_LIMIT,
    )
    model = Pipeline(stages=[vectorizer, regression]).fit(training)
    fitted, predicted = (
        model.transform(df).drop("terms", "features")
        for df in (training, _with_features(targets))
    )

    for traits in _ZONE_EFFECTS:
        shrunken_mean = F.sum(F.expr("label - prediction")) / (
            F.count("*") + _PRIOR_SERIES
        )
        effects = stage(
            fitted.groupBy(_effect_key(traits).alias("term")).agg(
                shrunken_mean.alias("effect")
            )
        )
        fitted, predicted = (
            lookup_join(
                df.withColumn("term", _effect_key(traits)), effects, ["term"], "left"
            )
            .withColumn("prediction", F.col("prediction") + F.zeroifnull("effect"))
            .drop("term", "effect")
            for df in (fitted, predicted)
        )

    level = F.coalesce("level", kind_mean + F.col("prediction"))
    return predicted.join(levels, ["kind", "series"], "left").select(
        *targets.columns,
        F.exp(clamp(level, -_MAX_LOG_LEVEL, _MAX_LOG_LEVEL)).alias("predicted_avg")
    )


def _with_features(df: DataFrame) -> DataFrame:
    with_traits = df.withColumns({name: F.expr(expr) for name, expr in _TRAITS.items()})
    return with_traits.withColumn("terms", F.array(*map(_effect_key, _EFFECTS)))


def _effect_key(traits: tuple[str, ...]) -> Column:
    return F.to_json(F.struct("kind", *traits))
