"""Evaluate latency and throughput samples against stored baselines, and build alert records."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.days import ALL_DAYS, DateRange
from driftwatch.functions.kinds import is_any_kind, is_kind, is_latency
from driftwatch.functions.limits import Limits, condition_text
from driftwatch.functions.numbers import is_finite, round_to
from driftwatch.functions.times import format_utc_timestamp
from driftwatch.operators.baselines import HAS_BASELINE, join_entries_as_of
from driftwatch.operators.joins import lookup_join
from driftwatch.series import KINDS, MetricKind
from driftwatch.settings import Settings

Watermarks = Mapping[MetricKind, float | None]

# Optional series columns that may have been added to an alert table's schema.
ADDED_COLUMNS = ("machine_type", "ip_type")


def read_watermarks(
    alerts: DataFrame, kinds: Sequence[MetricKind] = KINDS
) -> Watermarks:
    """Return each kind's watermark: the epoch seconds of its latest alerted sample.

    The watermarks are collected as a single row so they can be pushed to the sample scan as literals.
    """
    max_timestamps = (
        F.max(F.when(is_kind(kind), F.col("sample_timestamp"))) for kind in kinds
    )
    row = (
        alerts.filter(is_any_kind(kinds) & is_finite("sample_timestamp"))
        .agg(*max_timestamps)
        .first()
    )
    return dict(zip(kinds, row, strict=True))


def is_after_kind_watermark(
    watermarks: Watermarks, bootstrap: bool = False, column: str = "timestamp"
) -> Column:
    """Return whether a row is newer than its kind's watermark, or ``bootstrap`` if there is none."""
    conditions = (
        is_kind(kind)
        & (F.lit(bootstrap) if watermark is None else F.col(column) > watermark)
        for kind, watermark in watermarks.items()
    )
    return reduce(operator.or_, conditions)


def with_baseline(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join samples to ``baselines`` by series, keeping those with a mean and standard deviation."""
    return lookup_join(samples, baselines.filter(HAS_BASELINE), ["series"])


def with_baseline_as_of(
    samples: DataFrame,
    entries: DataFrame,
    settings: Settings,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Join samples to the latest baseline entry as of their ``day``, dropping unmatched samples.

    If that entry has a null mean or standard deviation, the sample is dropped; there is no fallback
    to older entries.
    """
    joined = join_entries_as_of(samples, entries, settings.baseline_max_age_days, days)
    return joined.filter(HAS_BASELINE)


def with_degraded_flag(
    samples: DataFrame, entries: DataFrame, settings: Settings
) -> DataFrame:
    """Return the samples that have a baseline as of their day, with a ``degraded`` flag."""
    joined = with_baseline_as_of(samples, entries, settings)
    return joined.withColumn("degraded", Limits.per_kind(settings).degraded())


def with_alert_labels(samples: DataFrame) -> DataFrame:
    """Null out throughput labels before a shuffle, since alerts do not include them."""
    return samples.withColumn("labels", F.when(is_latency(), F.col("labels")))


def added_columns(alert_table: DataFrame) -> list[str]:
    """Return the extra columns that new alerts need to match this table's schema."""
    return [f"series.{name}" for name in ADDED_COLUMNS if name in alert_table.columns]


def build_alerts(
    samples_with_baseline: DataFrame, settings: Settings, *extra_cols: Column | str
) -> DataFrame:
    """Build an alert table row, plus ``extra_cols``, for each sample that breaches its limits."""
    limits = Limits.per_kind(settings)
    value = round_to(F.col("value"), 2)
    mean = round_to(F.col("hist_avg"), 2)
    direction = limits.over_upper("above", "below")
    return samples_with_baseline.filter(limits.alerting()).select(
        F.col("series.sending_region").alias("s_reg"),
        F.col("series.receiving_region").alias("r_reg"),
        F.col("series.sending_zone").alias("s_zone"),
        F.col("series.receiving_zone").alias("r_zone"),
        mean.alias("hist_avg"),
        round_to(limits.over_upper(limits.upper, limits.lower), 3).alias("threshhold"),
        value.alias("sample_value"),
        F.lit(True).alias("alert"),
        format_utc_timestamp("time").alias("sample_date"),
        "series.test",
        "series.metric",
        F.col("entry_date").cast("string").alias("hist_entry_date"),
        "std_dev",
        condition_text(value, limits.sigmas, direction, mean).alias("alert_condition"),
        "run_uri",
        "sample_uri",
        F.col("timestamp").alias("sample_timestamp"),
        "labels",
        *extra_cols,
    )


def check_samples(
    samples: DataFrame,
    baselines: DataFrame,
    settings: Settings,
    *extra_cols: Column | str,
) -> DataFrame:
    """Return alerts for valid samples against one baseline per series, without deduplicating."""
    return build_alerts(
        with_baseline(with_alert_labels(samples), baselines), settings, *extra_cols
    )
