"""Root cause analysis: attribute degraded samples to a time period, zone, run or setting.

A sample is degraded if it is a latency spike or a throughput drop relative to the latest baseline
as of the sample date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.kinds import by_kind, is_any_kind, series_digest
from driftwatch.functions.limits import Limits
from driftwatch.functions.times import SECONDS_PER_HOUR, slot_start
from driftwatch.operators.alerts import with_degraded_flag
from driftwatch.operators.baselines import HAS_BASELINE, join_entries_as_of
from driftwatch.operators.episodes import find_degraded_episodes
from driftwatch.operators.incidents import assign_incidents, alerts_with_valid_time
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.quantiles import exact_median
from driftwatch.operators.samples import explode_labels, deduplicate_samples
from driftwatch.operators.zone_effects import estimate_zone_effects
from driftwatch.series import LATENCY
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES_AND_BASELINES, auto_partition
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

EPISODE_MIN_SAMPLES = 2
ZONE_SLOT_SECONDS = 6 * SECONDS_PER_HOUR
ZONE_MIN_SERIES, ZONE_MIN_SHARE = 3, 0.5
SUSPECT_MIN_JUDGED, SUSPECT_MIN_SHARE = 4, 0.75
LEAD_MIN_DEGRADED, LEAD_MIN_LIFT = 5, 2
INCIDENT_GAP_SECONDS = 15 * 60


@auto_partition(SAMPLES_AND_BASELINES)
def degradation_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge a series' consecutive degraded samples into episodes with start, end and recovery."""
    workspace = Workspace(spark, data_dir, settings)
    samples = workspace.samples()
    entries = workspace.entries()
    # Series strings dominate the shuffle size, so replace them with a digest until the episodes are
    # found. Evaluation needs only the test and digest, and only degraded samples need their value.
    digest = series_digest().alias("digest")
    compact_key = {"series": F.struct("series.test", digest)}
    evaluated = deduplicate_samples(
        with_degraded_flag(
            samples.withColumns(compact_key), entries.withColumns(compact_key), settings
        ),
        F.col("series.digest").alias("series"),
        "time",
        F.when(F.col("degraded"), F.col("value")).alias("value"),
        "degraded",
    )
    episodes = find_degraded_episodes(evaluated).filter(
        F.col("samples") >= EPISODE_MIN_SAMPLES
    )
    series_lookup = entries.select("series").distinct().select(digest, "series")
    return lookup_join(
        episodes.withColumnRenamed("series", "digest"), series_lookup, ["digest"]
    ).select(
        "first_sample_uri",
        "series.*",
        "started_at",
        "ended_at",
        "samples",
        by_kind(F.col("high"), F.col("low")).alias("worst_value"),
        "recovered_at",
    )


@auto_partition(SAMPLES_AND_BASELINES)
def zone_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find six-hour windows in which at least half of the series to or from a zone are degraded."""
    workspace = Workspace(spark, data_dir, settings)
    # Only degraded samples need a distinct count by URI, so the rest aggregate before the shuffle.
    series_counts = (
        with_degraded_flag(workspace.samples(), workspace.entries(), settings)
        .groupBy("series", slot_start("time", ZONE_SLOT_SECONDS).alias("slot_start"))
        .agg(F.expr("count(DISTINCT if(degraded, sample_uri, NULL)) AS degraded"))
    )
    zones = F.array_distinct(F.array("series.sending_zone", "series.receiving_zone"))
    return (
        series_counts.withColumn("zone", F.explode(zones))
        .groupBy("zone", "slot_start")
        .agg(
            F.count("*").alias("judged_series"),
            F.expr("count_if(degraded > 0) AS degraded_series"),
            F.sum("degraded").alias("degraded_samples"),
        )
        .filter(F.col("degraded_series") >= ZONE_MIN_SERIES)
        .filter(F.col("degraded_series") >= ZONE_MIN_SHARE * F.col("judged_series"))
    )


@auto_partition(SAMPLES_AND_BASELINES)
def suspect_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize benchmark runs and flag those whose degradation rate suggests faulty machines."""
    workspace = Workspace(spark, data_dir, settings)
    samples = join_entries_as_of(
        workspace.samples(), workspace.entries(), settings.baseline_max_age_days
    )
    is_degraded = F.when(F.expr(HAS_BASELINE), Limits.per_kind(settings).degraded())
    num_evaluated = F.col("judged")
    return (
        deduplicate_samples(samples, "run_uri", "time", is_degraded.alias("degraded"))
        .groupBy("run_uri")
        .agg(
            F.count("*").alias("samples"),
            F.count("degraded").alias("judged"),
            F.count_if("degraded").alias("degraded"),
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
        )
        .withColumn(
            "suspect",
            (num_evaluated >= SUSPECT_MIN_JUDGED)
            & (F.col("degraded") >= SUSPECT_MIN_SHARE * num_evaluated),
        )
    )


@auto_partition(SAMPLES_AND_BASELINES)
def degradation_by_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find label values whose daily degradation rate is at least twice that day's overall rate."""
    workspace = Workspace(spark, data_dir, settings)
    evaluated = with_degraded_flag(workspace.samples(), workspace.entries(), settings)
    # Labels dominate the row size, so the deduplication and the join share a single shuffle.
    labels = (
        workspace.read("raw_samples")
        .filter(is_any_kind())
        .select("sample_uri", "labels")
    )
    labelled_samples = labels.dropDuplicates(["sample_uri"]).join(
        evaluated.select("sample_uri", "day", "degraded").dropDuplicates(
            ["sample_uri"]
        ),
        "sample_uri",
    )
    has_min_degraded = F.col("degraded") >= LEAD_MIN_DEGRADED
    # Every evaluated sample has exactly one IP type, so that key's counts sum to the daily totals.
    is_ip_type = F.col("label_key") == "ip_type"
    label_counts = stage(
        explode_labels(labelled_samples)
        .groupBy("day", "label_key", "label_value")
        .agg(F.count("*").alias("judged"), F.count_if("degraded").alias("degraded"))
        .filter(has_min_degraded | is_ip_type)
    )
    daily_rates = (
        label_counts.filter(is_ip_type)
        .groupBy("day")
        .agg(F.expr("sum(degraded) / sum(judged) AS usual_share"))
    )
    return (
        lookup_join(label_counts.filter(has_min_degraded), daily_rates, ["day"])
        .withColumn("lift", F.expr("try_divide(degraded / judged, usual_share)"))
        .filter(F.col("lift") >= LEAD_MIN_LIFT)
        .drop("usual_share")
    )


def alert_incident_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group stored alerts into incidents, linked transitively by time proximity and shared zone."""
    alerts = Workspace(spark, data_dir, settings).read("prior_alerts")
    return assign_incidents(alerts_with_valid_time(alerts), INCIDENT_GAP_SECONDS)


@auto_partition(SAMPLES_AND_BASELINES)
def zone_slowdown_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a daily slowdown factor per zone to the latencies of all zone pairs.

    A pair's latency relative to its baseline is modelled as the product of its two zones' factors.
    This separates a faulty zone from its healthy peers.
    """
    workspace = Workspace(spark, data_dir, settings)
    samples = workspace.samples(kinds=[LATENCY]).filter(
        "value > 0 AND series.sending_zone != series.receiving_zone"
    )
    samples = join_entries_as_of(
        samples, workspace.entries([LATENCY]), settings.baseline_max_age_days
    )
    log_ratios = deduplicate_samples(
        samples.filter("hist_avg > 0"),
        "day",
        F.col("series.sending_zone").alias("sender"),
        F.col("series.receiving_zone").alias("receiver"),
        F.expr("ln(value) - ln(hist_avg) AS value"),
    )
    pair_medians = exact_median(log_ratios, ["day", "sender", "receiver"], "y").drop(
        "samples"
    )
    return estimate_zone_effects(pair_medians).selectExpr(
        "day", "zone", "pairs", "exp(effect) AS slowdown"
    )
