"""Classify series as latency or throughput, and check that their keys are complete."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.series import KINDS, LATENCY, PATH_COLUMNS, SERIES_COLUMNS, MetricKind


def is_kind(kind: MetricKind) -> Column:
    """Check whether a row's ``test`` and ``metric`` match ``kind``."""
    return F.expr(f"test = '{kind.test}' AND metric = '{kind.metric}'")


def is_any_kind(kinds: Sequence[MetricKind] = KINDS) -> Column:
    """Check whether a row matches any of ``kinds``."""
    return reduce(operator.or_, map(is_kind, kinds))


def is_latency() -> Column:
    """Check whether ``series`` measures latency, assuming it is either latency or throughput."""
    return F.expr(f"series.test = '{LATENCY.test}'")


def by_kind(latency: object, throughput: object) -> Column:
    """Select one of two values or columns based on the metric kind of ``series``."""
    return F.when(is_latency(), latency).otherwise(throughput)


def is_complete() -> Column:
    """Check that all ``series`` fields required for its metric kind are non-null."""
    has_path = F.expr(
        " AND ".join(f"series.{name} IS NOT NULL" for name in PATH_COLUMNS)
    )
    return has_path & (is_latency() | F.isnotnull("series.sending_thread_count"))


def series_without_zones() -> Column:
    """Drop the zone fields from ``series``, leaving a key at region-pair granularity."""
    return F.col("series").dropFields("sending_zone", "receiving_zone")


def series_digest() -> Column:
    """Return a hash key for ``series``: 128 bits of the SHA-256 of its fields as a JSON array."""
    columns = F.array(*(f"series.{name}" for name in SERIES_COLUMNS))
    return F.unhex(F.substring(F.sha2(F.to_json(columns), 256), 1, 32))
