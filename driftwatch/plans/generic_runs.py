"""Generic alert jobs that compute their baselines directly from a wide sample table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.limits import Limits, condition_text
from driftwatch.functions.numbers import finite_or_null, round_to
from driftwatch.operators import generic
from driftwatch.operators.groups import with_row_number
from driftwatch.operators.samples import deduplicate_samples
from driftwatch.series import SETUP_COLUMNS, WIDE_SERIES_COLUMNS
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import WIDE_SAMPLES, auto_partition
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

CORRECTED_SIGMAS = 3


def generic_alert_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each series' latest sample against its history, then store and return the alerts.

    The ``generic_`` settings specify the table and thresholds. Their test and machine type only
    select the watermark: the table is expected to contain only the matching samples.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.table("prior_generic_alerts")
    watermark = (
        table.read()
        .filter(F.col("test") == settings.generic_test)
        .filter(F.col("machine_type") == settings.generic_machine_type)
        .agg(F.max("sample_date"))
        .scalar()
    )
    candidates = _get_latest_with_history(workspace, per_test=False).filter(
        generic.is_after_watermark(watermark, settings.bootstrap)
    )
    alerts = generic.build_generic_alerts(
        candidates, settings, F.lit(settings.generic_table)
    )
    return table.append_if_any(alerts)


def generic_alert_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the generic check for every test and machine type, each with its own watermark."""
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.table("prior_generic_alerts")
    candidates = generic.filter_after_watermarks(
        _get_latest_with_history(workspace, per_test=True),
        table.read(),
        settings.bootstrap,
    )
    table_name = F.concat_ws("_", "machine_type", "test")
    return table.append_if_any(
        generic.build_generic_alerts(candidates, settings, table_name)
    )


@auto_partition(WIDE_SAMPLES)
def generic_alert_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the generic check for every past day and overwrite ``generic_backfill_alerts``."""
    workspace = Workspace(spark, data_dir, settings)
    samples = generic.watched_samples(workspace.wide_samples(), settings.up_to_run_day)
    daily_latest = generic.daily_latest_with_history(samples, settings.history_days + 1)
    alerts = generic.filter_limit_violations(daily_latest, settings).select(
        "sample_uri", "day", "value", "side", "history_samples", "hist_avg", "std_dev"
    )
    return workspace.table("generic_backfill_alerts").replace(alerts)


@auto_partition(WIDE_SAMPLES)
def leave_latest_out_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each wide series' latest value with the statistics of its other recent values."""
    wide_samples = Workspace(spark, data_dir, settings).wide_samples()
    samples = generic.watched_samples(wide_samples, settings.generic_window)
    return generic.latest_with_history_stats(
        generic.summarize_latest_and_history(samples, ["series"])
    ).select(
        "series.*",
        "sample_uri",
        "date_time",
        "value",
        "history_samples",
        "hist_avg",
        "std_dev",
    )


def generic_alerts_corrected(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the generic check without the known quirks that the standard version preserves.

    Units and tests are evaluated separately, null setup columns are allowed, large drops raise
    alerts, no prior alert is required, and the message reports the actual threshold and mean.
    """
    candidates = generic.filter_after_watermarks(
        leave_latest_out_stats(spark, data_dir, settings),
        Workspace(spark, data_dir, settings).read("prior_generic_alerts"),
        bootstrap=True,
    )
    limits = Limits(CORRECTED_SIGMAS, settings.generic_margin)
    value = round_to(F.col("value"), 5)
    mean = round_to(F.col("hist_avg"), 5)
    return candidates.filter(limits.spike() | limits.drop()).select(
        "sample_uri",
        *WIDE_SERIES_COLUMNS,
        "date_time",
        value.alias("sample_value"),
        mean.alias("hist_avg"),
        round_to(limits.side_limit(), 5).alias("threshhold"),
        condition_text(value, limits.sigmas, limits.side(), mean).alias(
            "alert_condition"
        ),
    )


def wide_sample_recency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the recent rows of each wide series, newest first, to inspect a check's input.

    Row 1 is evaluated, and the remaining rows are its history. ``recency`` is the rank in
    `generic_alert_run`, which ranks all tests of a setup together, and ``recency_in_test`` is the
    rank in `generic_alert_sweep`. Both evaluate a row only if ``setup_is_complete`` is true.
    """
    wide_samples = Workspace(spark, data_dir, settings).wide_samples()
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in SETUP_COLUMNS))
    monitored_rows = generic.filter_monitored_rows(
        wide_samples, settings.generic_window
    ).select(
        *WIDE_SERIES_COLUMNS,
        "sample_uri",
        "date_time",
        finite_or_null("value"),
        is_complete.alias("setup_is_complete"),
    )
    newest_first = [F.desc("date_time"), F.desc("sample_uri")]
    ranked = with_row_number(
        monitored_rows, (*SETUP_COLUMNS, "metric", "unit"), newest_first, "recency"
    )
    return with_row_number(
        stage(ranked), WIDE_SERIES_COLUMNS, ["recency"], "recency_in_test"
    )


def generic_high_water_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the watermark and the count of recent samples after it, per test and machine type.

    Without a watermark nothing is pending: that machine type is unmonitored until a ``bootstrap``.
    """
    workspace = Workspace(spark, data_dir, settings)
    monitored_rows = generic.filter_monitored_rows(
        workspace.wide_samples(), settings.generic_window
    )
    samples = deduplicate_samples(monitored_rows, "test", "machine_type", "date_time")
    return (
        generic.with_watermarks(samples, workspace.read("prior_generic_alerts"))
        .groupBy("test", "machine_type", "mark")
        .agg(
            F.count("*").alias("window_samples"),
            F.expr("count_if(date_time > mark) AS pending_samples"),
        )
    )


def _get_latest_with_history(workspace: Workspace, per_test: bool) -> DataFrame:
    monitored_rows = generic.filter_monitored_rows(
        workspace.wide_samples(), workspace.settings.generic_window
    )
    return generic.join_latest_with_history(
        monitored_rows.filter(F.lit(workspace.settings.enabled)), per_test
    )
