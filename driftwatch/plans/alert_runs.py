"""Alert runs that evaluate recent latency and throughput samples against the stored baselines.

A run processes the samples in the alert window that are newer than the watermark, the latest
sample timestamp in the alert table. Each is evaluated against its series' current baseline.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions import moments
from driftwatch.functions.kinds import series_without_zones
from driftwatch.functions.limits import Limits
from driftwatch.functions.numbers import finite_or_null
from driftwatch.operators.alerts import (
    Watermarks,
    added_columns,
    check_samples,
    is_after_kind_watermark,
    read_watermarks,
    with_baseline,
)
from driftwatch.operators.baselines import (
    HAS_BASELINE,
    current_entries,
    trailing_moments,
)
from driftwatch.operators.joins import lookup_join, anti_join, semi_join_large_table
from driftwatch.operators.samples import deduplicate_samples
from driftwatch.series import KINDS, LATENCY, THROUGHPUT, MetricKind
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES_AND_BASELINES, auto_partition
from driftwatch.sources import schemas
from driftwatch.sources.alert_log import ALERT_KEY, parse_log
from driftwatch.sources.scratch import stage
from driftwatch.sources.tables import empty_dataframe
from driftwatch.workspace import Workspace

# Defaults for settings that are null in the rule table.
RULE_DEFAULTS = {"threshhold": 3, "percentage_threshhold": 0.05, "hist_range_days": 10}


def get_high_water_marks(workspace: Workspace, *kinds: MetricKind) -> Watermarks:
    """Read the current watermarks for the given metric kinds from the alert table."""
    return read_watermarks(workspace.read("prior_alerts"), kinds)


def pending_samples(
    workspace: Workspace, watermarks: Watermarks, source: DataFrame | None = None
) -> DataFrame:
    """Return the valid samples in the alert window that are newer than their kind's watermark."""
    window_samples = workspace.samples(
        workspace.settings.alert_window, list(watermarks), source
    )
    return window_samples.filter(
        is_after_kind_watermark(watermarks, workspace.settings.bootstrap)
    )


def find_new_alerts(workspace: Workspace, watermarks: Watermarks) -> DataFrame:
    """Return the alerts for samples newer than the given watermarks, without writing them."""
    baselines = workspace.current_baselines(list(watermarks))
    extra_columns = added_columns(workspace.read("prior_alerts"))
    return check_samples(
        pending_samples(workspace, watermarks),
        baselines,
        workspace.settings,
        *extra_columns,
    )


def run_checks(workspace: Workspace, *kinds: MetricKind) -> DataFrame:
    """Detect, store and log alerts for each metric kind in turn, unless runs are disabled."""
    if not workspace.settings.enabled:
        return empty_dataframe(workspace.spark, schemas.ALERTS)
    published = [
        workspace.alert_store().publish(
            find_new_alerts(workspace, {kind: watermark}), kind.name
        )
        for kind, watermark in get_high_water_marks(workspace, *kinds).items()
    ]
    return reduce(DataFrame.unionByName, published)


def latency_alert_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store, log and return an alert for each new latency sample that is a spike."""
    return run_checks(Workspace(spark, data_dir, settings), LATENCY)


def throughput_alert_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store, log and return an alert for each new throughput sample that is a spike or small dip.

    Large drops do not trigger this rule; `throughput_drop_alerts` detects them.
    """
    return run_checks(Workspace(spark, data_dir, settings), THROUGHPUT).drop("labels")


def scheduled_alert_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run both checks on each trigger and return the full alert table.

    Each trigger re-reads the watermarks from the table, so it only appends alerts for samples
    loaded since the previous trigger.
    """
    workspace = Workspace(spark, data_dir, settings)
    for _ in range(settings.triggers):
        run_checks(workspace, LATENCY, THROUGHPUT)
    return workspace.read("prior_alerts")


def alert_run_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate a crash and restart, and count each new alert's table rows and log entries.

    The first run stops after storing its latency alerts, which advances the watermark. The
    restart still logs them and then checks throughput, so both counts are 1.
    """
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.alert_store()
    if settings.enabled:
        store.store(
            find_new_alerts(
                workspace, get_high_water_marks(workspace, LATENCY)
            ).distinct(),
            LATENCY.name,
        )
        restarted = workspace.reopened()
        for kind, watermark in get_high_water_marks(restarted, *KINDS).items():
            alerts = find_new_alerts(restarted, {kind: watermark}).distinct()
            restarted.alert_store().publish(alerts, kind.name)

    stored_alerts = store.table.read_changes(*store.appends())
    logged_alerts = parse_log(store.read_log())
    return (
        stored_alerts.select(*ALERT_KEY, F.lit(True).alias("stored"))
        .unionByName(logged_alerts.select(*ALERT_KEY, F.lit(False).alias("stored")))
        .groupBy(*ALERT_KEY)
        .agg(
            F.expr("count_if(stored) AS table_rows"),
            F.expr("count_if(!stored) AS log_entries"),
        )
    )


def configured_alert_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply every enabled rule in ``alert_rules`` in a single pass over the new samples.

    A rule sets the sigma and percentage thresholds, the baseline lookback in days and an optional
    machine type filter. The alerts, one per rule and sample, are appended to ``rule_alerts``.
    """
    workspace = Workspace(spark, data_dir, settings)
    rules = (
        workspace.read("alert_rules")
        .filter((F.col("function_on") == "True") & F.lit(settings.enabled))
        .withColumn("percentage_threshhold", finite_or_null("percentage_threshhold"))
        .fillna(RULE_DEFAULTS)
    )
    baselines = current_entries(
        workspace.entries_of_all_ranges(),
        settings.oldest_baseline_day,
        ("series", "hist_range_days"),
    )
    baselined = with_baseline(
        pending_samples(workspace, get_high_water_marks(workspace, *KINDS)), baselines
    )
    limits = Limits(F.col("threshhold"), F.col("percentage_threshhold"))
    alerts = (
        lookup_join(baselined, rules, ["test", "metric", "hist_range_days"])
        .filter("machine_type IS NULL OR machine_type = series.machine_type")
        .filter(limits.alerting())
        .select(
            "rule_id",
            "sample_uri",
            limits.side().alias("side"),
            "value",
            "entry_date",
            limits.side_limit().alias("limit_value"),
        )
        .distinct()
    )
    table = workspace.table("rule_alerts", alerts.schema.toDDL())
    return table.append_if_any(
        anti_join(alerts, table.read(), ["rule_id", "sample_uri"])
    )


def multi_source_latency_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the latency check on the union of ``raw_samples`` and ``provider_samples``.

    If a sample is in both, the ``raw_samples`` row takes precedence, even if it is invalid. Alerts
    include machine type, IP type, source and provider, which are added to the table schema.
    """
    workspace = Workspace(spark, data_dir, settings)
    raw_samples = workspace.read("raw_samples")
    all_samples = raw_samples.withColumn("source", F.lit("raw_samples")).unionByName(
        workspace.read("provider_samples").withColumn(
            "source", F.lit("provider_samples")
        ),
        allowMissingColumns=True,
    )
    pending = pending_samples(
        workspace,
        get_high_water_marks(workspace, LATENCY),
        source=all_samples.filter(F.lit(settings.enabled)),
    )
    extra_columns = ("series.machine_type", "series.ip_type", "source", "provider")
    alerts = stage(
        check_samples(
            pending, workspace.current_baselines([LATENCY]), settings, *extra_columns
        ).distinct()
    )

    # Alerts are rare, so deduplicate across sources on the alerts rather than on all samples.
    provider_alerts = alerts.filter("source = 'provider_samples'")
    provider_only_alerts = anti_join(
        provider_alerts,
        semi_join_large_table(raw_samples, provider_alerts, ["sample_uri"]),
        ["sample_uri"],
    )
    alerts = alerts.filter("source = 'raw_samples'").unionByName(provider_only_alerts)
    return workspace.alert_store().publish(alerts, "sources", widen=True)


def alert_merge_new(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Re-evaluate the full alert window, and store and log the alerts missing from the table.

    Merging by key catches late-arriving samples that the watermark would skip. Their alerts are
    flagged as ``behind_mark``.
    """
    workspace = Workspace(spark, data_dir, settings)
    stored_alerts = workspace.read("prior_alerts")
    window_samples = workspace.samples(settings.alert_window).filter(
        F.lit(settings.enabled)
    )
    alerts = check_samples(
        window_samples,
        workspace.current_baselines(),
        settings,
        *added_columns(stored_alerts),
    )
    is_late = ~is_after_kind_watermark(
        read_watermarks(stored_alerts), bootstrap=True, column="sample_timestamp"
    )
    new_alerts = anti_join(alerts.distinct(), stored_alerts, ALERT_KEY)
    return (
        workspace.alert_store()
        .publish(new_alerts, "merge")
        .withColumn("behind_mark", is_late)
    )


def throughput_drop_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find new throughput spikes and large drops beyond both the sigma and percentage bounds."""
    workspace = Workspace(spark, data_dir, settings)
    limits = Limits(settings.throughput_sigmas, settings.throughput_margin)
    pending = pending_samples(workspace, get_high_water_marks(workspace, THROUGHPUT))
    return (
        with_baseline(pending, workspace.current_baselines([THROUGHPUT]))
        .filter(limits.spike() | limits.drop())
        .select(
            "sample_uri",
            "series.*",
            "value",
            limits.side().alias("side"),
            "hist_avg",
            limits.side_limit().alias("limit_value"),
            F.try_divide("value", "hist_avg").alias("ratio"),
        )
        .distinct()
    )


@auto_partition(SAMPLES_AND_BASELINES)
def region_fallback_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate alert-window samples that have no baseline against a region-pair baseline.

    Pooling all zones of the region pair lets a new zone be monitored from its first day. The
    baseline covers the days before the sample's day and, as in a roll-up, is not deduplicated.
    """
    workspace = Workspace(spark, data_dir, settings)
    window = settings.alert_window
    history = workspace.samples(window.history(settings.history_days))
    regional_moments = trailing_moments(
        history.withColumn("series", series_without_zones()),
        [settings.history_days],
        window,
    ).select(
        F.col("series").alias("regions"), F.col("entry_date").alias("day"), "moments"
    )

    baselines = workspace.current_baselines().filter(HAS_BASELINE)
    unmatched_samples = lookup_join(
        workspace.samples(window), baselines, ["series"], "left_anti"
    )
    unmatched_samples = deduplicate_samples(unmatched_samples, "series", "day", "value")
    limits = Limits.per_kind(settings)
    return (
        lookup_join(
            unmatched_samples.withColumn("regions", series_without_zones()),
            regional_moments,
            ["regions", "day"],
        )
        .select("*", *moments.baseline_columns())
        .filter(limits.alerting())
        .withColumn("side", limits.side())
        .select("sample_uri", "series.*", "value", "side", "hist_avg", "std_dev")
    )


def alert_run_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the checks and return the outcome and bounds for each valid sample in the window.

    The ``outcome`` is ``behind_mark``, ``no_baseline``, ``alert`` or ``passed``.
    """
    workspace = Workspace(spark, data_dir, settings)
    limits = Limits.per_kind(settings)
    is_pending = is_after_kind_watermark(
        get_high_water_marks(workspace, *KINDS), settings.bootstrap
    )
    outcome = (
        F.when(~is_pending, "behind_mark")
        .when(~F.expr(HAS_BASELINE), "no_baseline")
        .when(limits.alerting(), "alert")
        .otherwise("passed")
    )
    samples = workspace.samples(settings.alert_window)
    return deduplicate_samples(
        lookup_join(samples, workspace.current_baselines(), ["series"], "left"),
        "series.*",
        F.col("time").alias("sample_time"),
        "value",
        "entry_date",
        *limits.bounds(),
        outcome.alias("outcome"),
    )
