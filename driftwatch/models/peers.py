"""Normalize runs across links and machines by scoring each against its peer group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.labels import label
from driftwatch.functions.numbers import is_finite
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.samples import deduplicate_samples
from driftwatch.series import LATENCY, THROUGHPUT
from driftwatch.sources.scratch import stage

# Measures used to score a run: score name -> (test, metric).
RUN_MEASURES = {
    "latency_score": (LATENCY.test, LATENCY.metric),
    "throughput_score": (THROUGHPUT.test, THROUGHPUT.metric),
    "runtime_score": ("iperf", "End to End Runtime"),
}
# Peers share a metric and unit, plus the first of these attribute sets with enough samples:
# the machines and their link, the link, the regions, or no further attributes.
_LINK = ("sending_zone", "receiving_zone", "vm_1_zone", "vm_2_zone")
PEER_TRAITS = (
    (*_LINK, "vm_1_machine_type", "ip_type", "sending_thread_count"),
    ("zones", "sending_thread_count"),
    ("regions", "sending_thread_count"),
    (),
)
MIN_PEERS, MIN_PEER_SPREAD = 5, 0.01
_QUARTILES = [0.25, 0.5, 0.75]


def run_scores(raw: DataFrame) -> DataFrame:
    """Return the median sample score per ``run_uri`` for each of `RUN_MEASURES`.

    ``samples`` counts scored samples, and ``coarse_samples`` those that fell back to peers on other
    machines. ``unscored_samples`` counts those with no positive value or too few peers in the same
    unit. Samples of other measures are not counted.

    The median is approximate, since a long-lived run may account for much of the table. Percentiles
    just below and above 0.5 give both middle values when the count is even.
    """
    middle_values = (
        F.percentile_approx(
            F.when(F.col("measure") == name, F.col("score")), [0.4999, 0.5001]
        )
        for name in RUN_MEASURES
    )
    medians = (
        ((pair[0] + pair[1]) / 2).alias(name)
        for name, pair in zip(RUN_MEASURES, middle_values)
    )
    return (
        _peer_scores(raw)
        .groupBy("run_uri")
        .agg(
            F.count("score").alias("samples"),
            F.expr("count_if(score IS NOT NULL AND score0 IS NULL) AS coarse_samples"),
            F.expr("count(measure) - count(score) AS unscored_samples"),
            *medians,
        )
    )


def _peer_scores(raw: DataFrame) -> DataFrame:
    """Score each sample against peer group N (``scoreN``); ``score`` uses the finest one available."""
    measure = F.coalesce(
        *(
            F.when((F.col("test") == test) & (F.col("metric") == metric), name)
            for name, (test, metric) in RUN_MEASURES.items()
        )
    )
    is_valid = F.isnotnull(measure) & is_finite("value") & (F.col("value") > 0)
    enriched = (
        raw.withColumn("labels", F.when(is_valid, F.col("labels")))
        .withColumns({key: label(key) for key in PEER_TRAITS[0]})
        .withColumn(
            "zones", F.array(*(F.coalesce(*_LINK[endpoint::2]) for endpoint in (0, 1)))
        )
        .withColumn(
            "regions",
            F.transform("zones", lambda zone: F.substring_index(zone, "-", 2)),
        )
    )
    # Serialize to JSON first: the hash skips nulls, so values in adjacent columns could collide.
    peer_keys = (
        F.xxhash64(F.to_json(F.struct("metric", "unit", *traits))).alias(
            f"peers{depth}"
        )
        for depth, traits in enumerate(PEER_TRAITS)
    )
    log_value = F.when(is_valid, F.log("value")).alias("level")
    samples = deduplicate_samples(
        enriched, "run_uri", measure.alias("measure"), log_value, *peer_keys
    )
    scored = samples = stage(samples.drop("sample_uri"))

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    robust_std = F.greatest(F.expr("(q[2] - q[0]) / 1.349D"), F.lit(MIN_PEER_SPREAD))
    for depth in range(len(PEER_TRAITS)):
        peer_stats = stage(
            samples.groupBy(f"peers{depth}")
            .agg(
                F.count("level").alias("n"),
                F.percentile_approx("level", _QUARTILES).alias("q"),
            )
            .filter(F.col("n") >= MIN_PEERS)
        )
        scored = lookup_join(scored, peer_stats, [f"peers{depth}"], "left")
        scored = scored.withColumn(
            f"score{depth}", F.expr("level - q[1]") / robust_std
        ).drop("n", "q")
    return scored.withColumn(
        "score", F.coalesce(*(f"score{n}" for n in range(len(PEER_TRAITS))))
    )
