"""Parse raw samples with packed labels into samples with time, day and series columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.days import ALL_DAYS, DateRange
from driftwatch.functions.kinds import is_any_kind, is_complete
from driftwatch.functions.labels import label, label_keys, label_values, extract_region
from driftwatch.functions.numbers import is_finite
from driftwatch.functions.times import (
    epoch_pushdown_filter,
    epoch_to_timestamp,
    time_within,
    utc_day,
)
from driftwatch.series import KINDS, LATENCY, PATH_COLUMNS, SERIES_COLUMNS, MetricKind

# Maps each network path column to its source label key.
PATH_LABELS = {
    "sending_zone": "sending_zone",
    "receiving_zone": "receiving_zone",
    "machine_type": "vm_1_machine_type",
    "ip_type": "ip_type",
}

# Optional partition column of a sample table, holding the UTC date.
DAY_PARTITION = "sample_day"


def prune_partitions(samples: DataFrame, days: DateRange) -> DataFrame:
    """Prune day partitions, if any, to the date range. Keep rows with a null partition value."""
    if DAY_PARTITION not in samples.columns:
        return samples
    day = F.col(DAY_PARTITION)
    return samples.filter(
        day.isNull() | day.between(days.first or day, days.last or day)
    )


def with_day_partition(
    samples: DataFrame, time: Column | str | None = None
) -> DataFrame:
    """Add `DAY_PARTITION` from ``time``, defaulting to the epoch seconds in ``timestamp``."""
    day = utc_day(epoch_to_timestamp("timestamp") if time is None else time)
    return samples.withColumn(DAY_PARTITION, day)


def with_time(samples: DataFrame, epoch_column: str = "timestamp") -> DataFrame:
    """Add ``time`` and ``day``, which are null where the epoch seconds are implausible."""
    return samples.withColumn("time", epoch_to_timestamp(epoch_column)).withColumn(
        "day", utc_day("time")
    )


def with_path(
    samples: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the network path columns extracted from ``labels``, plus any ``extra_cols``.

    A single-row generator acts as an optimization barrier. Without it, Catalyst would inline each
    label extraction into every filter on its result, and extraction dominates the cost of a scan.
    """
    columns = {name: label(key) for name, key in PATH_LABELS.items()} | dict(
        extra_cols or {}
    )
    regions = (
        extract_region("sending_zone", F.col("sending_zone")).alias("sending_region"),
        extract_region("receiving_zone", F.col("receiving_zone")).alias(
            "receiving_region"
        ),
    )
    extracted_cols = F.inline(F.array(F.struct(*columns, *regions)))
    return samples.withColumns(columns).select(*samples.columns, extracted_cols)


def with_series(samples: DataFrame) -> DataFrame:
    """Add the ``series`` struct, which may be incomplete, to latency and throughput samples."""
    thread_count = label(
        "sending_thread_count", F.when(F.col("test") != LATENCY.test, F.col("labels"))
    )
    return (
        with_path(samples, {"sending_thread_count": thread_count})
        .withColumn("series", F.struct(*SERIES_COLUMNS))
        .drop(*PATH_COLUMNS, "sending_thread_count")
    )


def flatten_series(df: DataFrame) -> DataFrame:
    """Flatten the ``series`` struct into leading columns to match table and report schemas."""
    return df.select("series.*", "*").drop("series")


def get_valid_samples(
    raw_samples: DataFrame,
    days: DateRange = ALL_DAYS,
    kinds: Sequence[MetricKind] = KINDS,
) -> DataFrame:
    """Return rows of the given kinds and days with a finite value, valid time and complete series.

    Adds ``time``, ``day`` and ``series`` to the input columns. Does not remove duplicates.
    """
    predicate = (
        is_any_kind(kinds)
        & epoch_pushdown_filter("timestamp", days)
        & is_finite("value")
    )
    filtered = prune_partitions(raw_samples, days).filter(predicate)
    timestamped = with_time(filtered).filter(
        F.isnotnull("time") & time_within("time", days)
    )
    return with_series(timestamped).filter(is_complete())


def deduplicate_samples(samples: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per sample, selecting only ``sample_uri`` and the given columns.

    Rows that share a ``sample_uri`` are exact duplicates, so ``distinct()`` is sufficient. It runs
    as a hash aggregate that combines any number of duplicates before the shuffle.
    """
    return samples.select("sample_uri", *columns).distinct()


def deduplicate_with_counts(samples: DataFrame) -> DataFrame:
    """Return one full row per ``sample_uri``, with its occurrence count in ``copies``."""
    row = F.any_value(F.struct(*samples.columns)).alias("row")
    deduplicated = samples.groupBy("sample_uri").agg(row, F.count("*").alias("copies"))
    return deduplicated.select("row.*", "copies")


def explode_labels(samples: DataFrame, with_null_key: bool = False) -> DataFrame:
    """Explode ``labels`` into one row per distinct ``label_key``, with its first ``label_value``.

    ``with_null_key`` adds one null-key row per sample, which can be used to count samples.
    """
    keys = F.array_distinct("keys")
    if with_null_key:
        keys = F.array_append(F.coalesce(keys, F.array()), None)
    return (
        samples.withColumns({"keys": label_keys(), "texts": label_values()})
        .withColumn("label_key", F.explode(keys))
        .withColumn(
            "label_value", F.expr("texts[int(array_position(keys, label_key)) - 1]")
        )
        .drop("labels", "keys", "texts")
    )
