"""Jobs that compute, maintain and audit the baseline tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions import moments
from driftwatch.functions.kinds import is_complete, is_kind, series_without_zones
from driftwatch.functions.limits import Limits
from driftwatch.operators.baselines import (
    current_entries,
    entries_for_day,
    get_latest_entries,
    to_baseline_entries,
    table_rows,
    trailing_moments,
)
from driftwatch.operators.clipping import sigma_clip
from driftwatch.operators.joins import with_match_flag, lookup_join
from driftwatch.operators.samples import deduplicate_samples, flatten_series
from driftwatch.series import KINDS, LATENCY, SERIES_COLUMNS, THROUGHPUT
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES, SAMPLES_AND_BASELINES, auto_partition
from driftwatch.sources.scratch import stage
from driftwatch.sources.tables import StoredTable
from driftwatch.workspace import Workspace

ENTRY_KEY = ("series", "hist_range_days", "entry_date")
BACKFILLED_DAYS = 41
BACKFILLED_RANGES = (10, 30)
ROLLUP_TOLERANCE = 1e-12
AUDIT_TOLERANCE = 0.05
CLIPPED_HISTORY_DAYS = 30
CLIPPING_SIGMAS = 3


def baseline_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append and return each series' mean and standard deviation over the days before the run day.

    A rerun replaces this job's entries for that day if late-arriving samples changed them, and is
    otherwise a no-op. Entries from the original input tables are always preserved.
    """
    workspace = Workspace(spark, data_dir, settings)
    history = workspace.samples(
        DateRange.before(settings.run_day, settings.history_days)
    )
    entries = stage(entries_for_day(history, settings.run_day, settings.history_days))
    for kind in KINDS:
        new_rows = table_rows(entries, kind).filter(is_kind(kind))
        _store_rollup(workspace.table(kind.baseline_table), new_rows, settings)
    return flatten_series(entries)


def region_baseline_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute baselines per region pair across all zones and write them to ``region_baselines``."""
    workspace = Workspace(spark, data_dir, settings)
    history = workspace.samples(
        DateRange.before(settings.run_day, settings.history_days)
    )
    pooled = history.withColumn("series", series_without_zones())
    entries = flatten_series(
        entries_for_day(pooled, settings.run_day, settings.history_days)
    )
    table = workspace.table("region_baselines", partition_by=["entry_date"])
    return table.replace_partitions(entries, [settings.run_day])


@auto_partition(SAMPLES, stores_result=True)
def baseline_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the 10-day and 30-day baselines of every series for the last six weeks.

    Overwrites the matching date partitions of ``backfilled_latency`` and
    ``backfilled_throughput``.
    """
    workspace = Workspace(spark, data_dir, settings)
    dates = DateRange.ending(settings.run_day, BACKFILLED_DAYS)
    lookback = dates.history(max(BACKFILLED_RANGES))
    results = []
    for kind in KINDS:
        entries = trailing_moments(
            workspace.samples(lookback, [kind]), BACKFILLED_RANGES, dates
        ).select(
            "series.*",
            "entry_date",
            "hist_range_days",
            moments.count().alias("samples"),
            *moments.baseline_columns(),
        )
        table = workspace.table(f"backfilled_{kind.name}", partition_by=["entry_date"])
        results.append(
            table.replace_partitions(entries.hint("rebalance", "entry_date"), dates)
        )
    return reduce(DataFrame.unionByName, results)


@auto_partition(SAMPLES_AND_BASELINES)
def baseline_refresh_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute and upsert the alert window's throughput baselines to include late-arriving data.

    Each recomputed entry replaces all existing entries with the same key. Only the window's date
    partitions are rewritten. Returns the full table, with upserted entries flagged ``refreshed``.
    """
    workspace = Workspace(spark, data_dir, settings)
    dates = settings.alert_window
    history = workspace.samples(dates.history(settings.history_days), [THROUGHPUT])
    updates = stage(
        trailing_moments(history, [settings.history_days], dates).select(
            *ENTRY_KEY, *moments.baseline_columns()
        )
    )

    table = workspace.table(THROUGHPUT.baseline_table)
    window_rows = table.read().filter(
        F.col("entry_date").between(dates.first, dates.last)
    )
    existing = window_rows.withColumn("series", F.struct(*SERIES_COLUMNS))
    unmatched = lookup_join(existing, updates, ENTRY_KEY, "left_anti").drop("series")
    table.replace_partitions(
        unmatched.unionByName(table_rows(updates, THROUGHPUT)), dates
    )

    merged = with_match_flag(
        to_baseline_entries(table.read(), THROUGHPUT), updates, ENTRY_KEY, "refreshed"
    )
    return flatten_series(merged)


def baseline_table_compaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate both baseline tables by series, range and date, and archive expired entries.

    Expired entries move to ``<table>_archive``. Returns the retained entries, with each key's row
    count before deduplication in ``copies``.
    """
    workspace = Workspace(spark, data_dir, settings)
    is_expired = F.col("entry_date") < settings.oldest_baseline_day
    reports = []
    for kind in KINDS:
        table = workspace.table(kind.baseline_table)
        existing = table.read()
        # Archive first, with an idempotency tag, so an interrupted run can't lose or duplicate rows.
        tag = f"of-{table.version()}-before-{settings.oldest_baseline_day}"
        workspace.table(f"{kind.baseline_table}_archive").append_once(
            existing.filter(is_expired), tag
        )

        entries = to_baseline_entries(existing.filter(~is_expired), kind)
        deduplicated = stage(
            get_latest_entries(entries, ENTRY_KEY, F.count("*").alias("copies"))
        )
        table.replace(table_rows(deduplicated, kind).hint("rebalance", "entry_date"))
        reports.append(deduplicated.withColumn("source", F.lit(kind.baseline_table)))
    return reduce(DataFrame.unionByName, reports).select(
        "source",
        "series.*",
        "hist_range_days",
        "entry_date",
        "hist_avg",
        "std_dev",
        "copies",
    )


def current_control_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' current baseline and the four control limits the next run will apply."""
    workspace = Workspace(spark, data_dir, settings)
    limits_by_kind = {
        LATENCY: Limits(settings.latency_sigmas, settings.latency_margin),
        THROUGHPUT: Limits(settings.throughput_sigmas, settings.throughput_margin),
    }
    results = []
    for kind, limits in limits_by_kind.items():
        entries = to_baseline_entries(workspace.read(kind.baseline_table), kind)
        entries = entries.filter(F.col("hist_range_days") == settings.history_days)
        results.append(
            current_entries(entries, settings.oldest_baseline_day).select(
                F.lit(kind.baseline_table).alias("source"),
                "series.*",
                "entry_date",
                "hist_avg",
                "std_dev",
                *limits.bounds(),
            )
        )
    return reduce(DataFrame.unionByName, results)


@auto_partition(SAMPLES_AND_BASELINES)
def baseline_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each stored baseline mean against the mean recomputed from its source samples."""
    workspace = Workspace(spark, data_dir, settings)
    keys = ["series", "entry_date"]
    stored = (
        workspace.entries()
        .filter(is_complete())
        .groupBy(keys)
        .agg(F.max("hist_avg").alias("stored_avg"))
    )
    recomputed = trailing_moments(workspace.samples(), [settings.history_days]).select(
        *keys, moments.count().alias("samples"), moments.mean().alias("fresh_avg")
    )
    exceeds_tolerance = F.expr("abs(stored_avg - fresh_avg)") > AUDIT_TOLERANCE * F.abs(
        "fresh_avg"
    )
    status = (
        F.when(F.col("samples") == 0, "no_samples")
        .when(F.isnull("stored_avg"), "no_value")
        .when(exceeds_tolerance, "off")
        .otherwise("ok")
    )
    return (
        stored.join(recomputed, keys, "left")
        .fillna({"samples": 0})
        .select("series.*", "entry_date", "stored_avg", "samples", "fresh_avg")
        .withColumn("status", status)
    )


@auto_partition(SAMPLES)
def sigma_clipped_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 30-day baselines robust to spikes by sigma clipping until no outliers remain."""
    lookback = DateRange.before(settings.run_day, CLIPPED_HISTORY_DAYS)
    samples = deduplicate_samples(
        Workspace(spark, data_dir, settings).samples(lookback), "series", "value"
    )
    return flatten_series(sigma_clip(samples, CLIPPING_SIGMAS))


def _store_rollup(table: StoredTable, new_rows: DataFrame, settings: Settings) -> None:
    """Write ``new_rows`` over any prior rollup of that date and range, keeping original rows."""
    if not table.version():
        table.append(new_rows)
        return
    is_run_day = F.col("entry_date") == settings.run_day
    existing, original = (
        df.filter(is_run_day).select(new_rows.columns)
        for df in (table.read(), table.read_origin())
    )
    same_range_rows = existing.filter(F.col("hist_range_days") == settings.history_days)
    previous = stage(same_range_rows.exceptAll(original))
    if previous.isEmpty():
        table.append_if_any(new_rows)
    elif _rollups_differ(previous, new_rows):
        table.replace_partitions(
            existing.exceptAll(previous).union(new_rows), [settings.run_day]
        )


def _rollups_differ(previous: DataFrame, current: DataFrame) -> bool:
    """Return whether two rollups differ beyond floating-point error from summation order."""
    stat_cols = ("hist_avg", "std_dev")
    tolerance = ROLLUP_TOLERANCE * F.max(F.abs("hist_avg"))
    changed = [
        (F.count(name) == 1) | (F.max(name) - F.min(name) > tolerance)
        for name in stat_cols
    ]
    comparison = (
        previous.union(current)
        .groupBy(current.drop(*stat_cols).columns)
        .agg(((F.count("*") != 2) | changed[0] | changed[1]).alias("differs"))
    )
    return not comparison.filter("differs").isEmpty()
