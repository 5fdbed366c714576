"""Historical alerting jobs that evaluate each sample against its point-in-time baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions.kinds import is_kind
from driftwatch.functions.limits import Limits
from driftwatch.functions.times import dates_between, parse_iso_date
from driftwatch.operators.alerts import build_alerts, with_baseline_as_of
from driftwatch.operators.baselines import join_entries_as_of
from driftwatch.operators.incidents import alerts_with_valid_time
from driftwatch.operators.joins import (
    with_match_flag,
    lookup_join,
    semi_join_large_table,
)
from driftwatch.operators.samples import deduplicate_samples
from driftwatch.series import KINDS, LATENCY
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES_AND_BASELINES, auto_partition
from driftwatch.sources.alert_log import ALERT_KEY
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

REPLAYED_DAYS = 31
SWEPT_SIGMAS = (1, 2, 3, 4, 5, 6)
SWEPT_PERCENTAGES = (1, 5, 10, 25)


@auto_partition(SAMPLES_AND_BASELINES, stores_result=True)
def alert_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill alerts for all days up to the run day, appending those not ``already_stored``.

    Watermarks are ignored, and no sample is evaluated against a baseline newer than itself. The
    alerts are not logged, to avoid notifications for past events. Labels account for most of a
    sample's size, so they are left out during evaluation and joined back for the alerts only.
    """
    workspace = Workspace(spark, data_dir, settings)
    date_range = settings.up_to_run_day
    samples = workspace.samples(date_range).withColumn(
        "labels", F.lit(None).cast("string")
    )
    baselined = with_baseline_as_of(samples, workspace.entries(), settings, date_range)
    alerts = build_alerts(
        baselined, settings, "series.machine_type", "series.ip_type"
    ).distinct()
    alerts = stage(
        with_match_flag(
            alerts, workspace.read("prior_alerts"), ALERT_KEY, "already_stored"
        )
    )

    latency_samples = workspace.read("raw_samples").filter(is_kind(LATENCY))
    alerted_samples = semi_join_large_table(
        latency_samples, alerts.filter(is_kind(LATENCY)), ["sample_uri"]
    )
    labelled_alerts = alerts.drop("labels").join(
        deduplicate_samples(alerted_samples, "labels"), "sample_uri", "left"
    )
    alerts = stage(labelled_alerts.select(alerts.columns))

    new_alerts = alerts.filter("NOT already_stored").drop("already_stored")
    if not new_alerts.isEmpty():
        workspace.table("prior_alerts").append(new_alerts, widen=True)
    return alerts


@auto_partition(SAMPLES_AND_BASELINES)
def daily_run_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay a month of daily runs, carrying the watermark forward, and return their alerts.

    The runs need not execute sequentially. A breach filtered out by a watermark is never newer
    than it, so the watermark is the latest breach timestamp of all earlier runs, filtered or not.
    """
    workspace = Workspace(spark, data_dir, settings)
    run_days = DateRange.ending(settings.run_day, REPLAYED_DAYS)
    lookback_days = settings.window_days - 1
    samples = workspace.samples(
        DateRange(run_days.first - timedelta(lookback_days), run_days.last)
    )
    evaluation_days = dates_between(
        F.col("day"), F.date_add("day", lookback_days), run_days
    )
    samples_per_run = join_entries_as_of(
        samples,
        workspace.entries(),
        settings.baseline_max_age_days,
        run_days,
        judged_on=evaluation_days,
    )
    breaches = stage(
        samples_per_run.filter(Limits.per_kind(settings).alerting())
        .selectExpr(
            "sample_uri",
            "day AS run_day",
            "series.test",
            "series.metric",
            "timestamp AS sample_timestamp",
            "value",
            "entry_date",
        )
        .distinct()
    )

    earlier_runs_window = (
        Window.partitionBy("test")
        .orderBy("run_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        breaches.groupBy("test", "run_day")
        .agg(F.max("sample_timestamp").alias("newest"))
        .select(
            "test", "run_day", F.max("newest").over(earlier_runs_window).alias("mark")
        )
    )
    # Safe to broadcast: there is at most one watermark per metric kind and replayed day.
    return (
        breaches.join(F.broadcast(watermarks), ["test", "run_day"])
        .filter("mark IS NULL OR sample_timestamp > mark")
        .select(breaches.columns)
    )


@auto_partition(SAMPLES_AND_BASELINES)
def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all historical spikes, small dips and drops per sigma and percentage threshold."""
    workspace = Workspace(spark, data_dir, settings)
    baselined = deduplicate_samples(
        with_baseline_as_of(workspace.samples(), workspace.entries(), settings),
        "test",
        "value",
        "hist_avg",
        "std_dev",
    )
    # Null-valued placeholder rows are not counted, but give tests without samples zero counts.
    placeholders = spark.range(1).select(
        F.explode(F.lit([kind.test for kind in KINDS])).alias("test")
    )
    limits = Limits(F.col("k"), F.col("pct") / 100)
    return (
        baselined.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("k", F.explode(F.lit(list(SWEPT_SIGMAS))))
        .withColumn("pct", F.explode(F.lit(list(SWEPT_PERCENTAGES))))
        .groupBy("test", "k", "pct")
        .agg(
            F.count("value").alias("judged"),
            F.count_if(limits.spike()).alias("above"),
            F.count_if(limits.small_dip()).alias("small_dips"),
            F.count_if(limits.drop()).alias("drops"),
        )
    )


@auto_partition(SAMPLES_AND_BASELINES)
def premature_alert_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Re-evaluate stored alerts whose baseline was newer than their sample.

    Such a baseline may include the sample itself. Each alert is ``confirmed`` or ``withdrawn``
    using the point-in-time baseline, or ``unknown`` if the sample is missing or can't be evaluated.
    """
    workspace = Workspace(spark, data_dir, settings)
    premature_alerts = stage(
        alerts_with_valid_time(workspace.read("prior_alerts"))
        .filter(parse_iso_date("hist_entry_date") > F.col("day"))
        .select("sample_uri", "hist_entry_date")
        .distinct()
    )
    alerted_samples = semi_join_large_table(
        workspace.read("raw_samples"), premature_alerts, ["sample_uri"]
    )
    samples = workspace.samples(source=alerted_samples)
    is_alert = Limits.per_kind(settings).alerting()
    verdicts = deduplicate_samples(
        with_baseline_as_of(samples, workspace.entries(), settings),
        F.when(is_alert, "confirmed").otherwise("withdrawn").alias("verdict"),
        F.col("entry_date").alias("proper_entry_date"),
    )
    return lookup_join(premature_alerts, verdicts, ["sample_uri"], "left").fillna(
        {"verdict": "unknown"}
    )
