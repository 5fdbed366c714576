"""The generic check: compare each series' latest sample with its other recent samples.

It reads a wide sample table, in which the settings are columns, and needs no stored baselines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions import moments
from driftwatch.functions.limits import Limits, condition_text
from driftwatch.functions.numbers import finite_or_null, is_finite, round_to
from driftwatch.functions.times import time_within, utc_day, format_utc_timestamp
from driftwatch.operators.groups import aggregate_by
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.samples import prune_partitions, deduplicate_samples
from driftwatch.series import GENERIC_METRICS, SETUP_COLUMNS, WIDE_SERIES_COLUMNS
from driftwatch.settings import Settings
from driftwatch.sources.scratch import stage


def filter_monitored_rows(wide_samples: DataFrame, days: DateRange) -> DataFrame:
    """Filter to rows in the date range whose metric is monitored by the generic check."""
    is_monitored = F.col("metric").isin(*GENERIC_METRICS) & time_within(
        "date_time", days
    )
    return prune_partitions(wide_samples, days).filter(is_monitored)


def watched_samples(wide_samples: DataFrame, days: DateRange) -> DataFrame:
    """Return distinct monitored samples with ``series``, ``date_time`` and a finite ``value``."""
    series = F.struct(*WIDE_SERIES_COLUMNS).alias("series")
    finite_samples = filter_monitored_rows(wide_samples, days).filter(
        is_finite("value")
    )
    return deduplicate_samples(finite_samples, series, "date_time", "value")


def summarize_latest_and_history(
    samples: DataFrame, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Compute ``moments`` separately for each key's latest sample and for its history.

    The ``newest`` struct is non-null only in the latest sample's row. ``extra_keys`` subdivide the
    history. Ranking would sort a whole series in one task, so the latest sample is found by
    aggregation and joined back on ``sample_uri``, a join key that large series cannot skew.
    """
    order_cols = ("date_time", "sample_uri")
    other_cols = (
        name
        for name in samples.columns
        if name not in (*keys, *extra_keys, *order_cols)
    )
    latest = F.when(F.col("is_newest"), F.struct(*order_cols, *other_cols)).alias(
        "newest"
    )
    latest_uris = aggregate_by(
        samples, keys, F.max(F.struct(*order_cols)).alias("last")
    ).selectExpr("last.sample_uri", "true AS is_newest")
    return (
        lookup_join(samples, latest_uris, ["sample_uri"], "left")
        .groupBy(*keys, *extra_keys, latest)
        .agg(moments.summarize())
    )


def latest_with_history_stats(summaries: DataFrame) -> DataFrame:
    """Merge the partial summaries of each ``series`` into its latest sample and history stats."""
    history = moments.merge(F.when(F.isnull("newest"), F.col("moments")))
    return _flatten_sample_and_history(
        aggregate_by(summaries, ["series"], F.max("newest").alias("newest"), history)
    )


def daily_latest_with_history(samples: DataFrame, days_back: int) -> DataFrame:
    """Return each series' latest sample per day with history stats over a ``days_back`` lookback.

    Each day's two summaries (earlier samples, then the latest sample) get consecutive sort keys,
    so a range frame covers exactly the samples that precede the latest one within the lookback.
    """
    summaries = summarize_latest_and_history(
        samples.withColumn("day", utc_day("date_time")), ["series", "day"]
    )
    history_window = (
        Window.partitionBy(F.xxhash64("series"), "series")
        .orderBy(F.expr("2 * unix_date(day) + int(newest IS NOT NULL)"))
        .rangeBetween(-2 * days_back - 1, -1)
    )
    with_history = summaries.select("day", "newest", moments.merge(over=history_window))
    return _flatten_sample_and_history(with_history.filter(F.isnotnull("newest")))


def _flatten_sample_and_history(summaries: DataFrame) -> DataFrame:
    """Flatten the ``newest`` and ``moments`` structs into sample and history columns."""
    history_samples = moments.count().alias("history_samples")
    flattened = summaries.select(
        "*", "newest.*", history_samples, *moments.baseline_columns()
    )
    return flattened.drop("newest", "moments")


def join_latest_with_history(df: DataFrame, per_test: bool) -> DataFrame:
    """Join each latest row to every history with the same setup, test and metric, ignoring unit.

    This is the standard generic check, whose output must stay comparable with stored alerts. One
    latest row is selected per setup, metric and unit, and also per test if ``per_test`` is set.
    All other rows count as history, including duplicates of the latest row. Rows with a null setup
    column are dropped.
    """
    df = df.dropna(subset=list(SETUP_COLUMNS)).select(
        F.struct(*SETUP_COLUMNS, "metric").alias("setup"),
        F.struct("unit", *(["test"] if per_test else [])).alias("ranked_within"),
        "test",
        "date_time",
        "sample_uri",
        "run_uri",
        finite_or_null("value"),
    )
    ranking_keys = ["setup", "ranked_within"]
    summaries = stage(summarize_latest_and_history(df, ranking_keys, "test"))

    duplicate_moments = moments.constant_moments(
        F.col("newest.value"), moments.count() - 1
    )
    history_moments = F.when(F.isnull("newest"), F.col("moments")).when(
        moments.count() > 1, duplicate_moments
    )
    histories = summaries.groupBy(*ranking_keys, "test").agg(
        moments.merge(history_moments)
    )
    pairs = lookup_join(
        summaries.filter(F.isnotnull("newest")).select("setup", "test", "newest.*"),
        histories.select("setup", "test", *moments.baseline_columns()),
        ["setup", "test"],
    )
    return pairs.select("setup.*", "*").drop("setup")


def is_after_watermark(watermark: Column, bootstrap: bool) -> Column:
    """Check whether ``date_time`` is after ``watermark``, defaulting to ``bootstrap`` on null."""
    return F.coalesce(F.col("date_time") > watermark, F.lit(bootstrap))


def with_watermarks(df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the watermark column ``mark``: the latest stored alert time per test and machine type."""
    keys = ["test", "machine_type"]
    watermarks = stage(alerts.groupBy(*keys).agg(F.max("sample_date").alias("mark")))
    return lookup_join(df, watermarks, keys, "left")


def filter_after_watermarks(
    df: DataFrame, alerts: DataFrame, bootstrap: bool
) -> DataFrame:
    """Filter to rows later than the watermark for their test and machine type."""
    return with_watermarks(df, alerts).filter(
        is_after_watermark(F.col("mark"), bootstrap)
    )


def standard_limits(settings: Settings) -> Limits:
    """Return the configured limits for the generic check."""
    return Limits(settings.generic_sigmas, settings.generic_margin)


def filter_limit_violations(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to spikes and small dips, and add the ``side`` column."""
    limits = standard_limits(settings)
    return df.filter(limits.spike() | limits.small_dip()).withColumn(
        "side", limits.side()
    )


def build_generic_alerts(
    pairs: DataFrame, settings: Settings, table_name: Column
) -> DataFrame:
    """Build a generic alert row for each sample-history pair that violates its limits.

    The condition text stays consistent with existing rows in the table: it always reports one
    standard deviation, and for a dip it shows the number of history days instead of the mean.
    """
    limits = standard_limits(settings)
    value = round_to(F.col("value"), 5)
    mean = round_to(F.col("hist_avg"), 5)
    alert_condition = condition_text(
        value,
        F.lit(1),
        limits.over_upper("above", "below"),
        limits.over_upper(mean, settings.history_days),
    )
    return filter_limit_violations(pairs, settings).select(
        "sending_region",
        "receiving_region",
        "sending_zone",
        "receiving_zone",
        "test",
        "metric",
        "machine_type",
        F.lit(settings.history_days).cast("long").alias("hist_range_days"),
        F.col("vm_1_mtu").cast("string").alias("mtu"),
        F.col("vm_1_gce_egress_bandwidth_tier").alias("egress_bandwidth_tier"),
        F.col("vm_1_gce_nic_type").alias("nic_type"),
        "network_tier",
        F.col("vm_1_placement_group_style").alias("placement_group_style"),
        mean.alias("hist_avg"),
        value.alias("sample_value"),
        F.col("date_time").alias("sample_date"),
        format_utc_timestamp("date_time").alias("sample_date_str"),
        "run_uri",
        "sample_uri",
        round_to(limits.over_upper(limits.upper, limits.lower), 5).alias("threshhold"),
        F.lit(True).alias("alert"),
        alert_condition.alias("alert_condition"),
        table_name.alias("table_name"),
        "sending_thread_count",
    )
