"""Repair data quality issues in samples when the correction is unambiguous."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.kinds import is_kind
from driftwatch.functions.numbers import is_finite
from driftwatch.functions.times import epoch_to_timestamp
from driftwatch.series import KINDS, LATENCY, THROUGHPUT

REPAIR_FLAGS = ("name_repaired", "time_repaired", "unit_repaired")


def with_repairs(samples: DataFrame) -> DataFrame:
    """Repair names, timestamps and units, flagging each repair and keeping originals in ``was``.

    Latency and throughput names that differ in case or surrounding spaces are normalized.
    Millisecond timestamps are converted to seconds. Microseconds and Gbits/sec are converted to
    the standard unit of their metric kind.
    """
    original = F.struct("test", "metric", "value", "unit", "timestamp")
    normalized = samples.withColumn("was", original).withColumn(
        "seconds", F.col("timestamp") / 1000
    )
    for kind in KINDS:
        matches_kind = _matches_normalized_name(
            "test", kind.test
        ) & _matches_normalized_name("metric", kind.metric)
        normalized = normalized.withColumns(
            {
                "test": F.when(matches_kind, kind.test).otherwise(F.col("test")),
                "metric": F.when(matches_kind, kind.metric).otherwise(F.col("metric")),
            }
        )

    is_millis = (
        epoch_to_timestamp("timestamp").isNull()
        & epoch_to_timestamp("seconds").isNotNull()
    )
    is_micros = is_kind(LATENCY) & (F.col("unit") == "us")
    is_gigabits = is_kind(THROUGHPUT) & (F.col("unit") == "Gbits/sec")
    value = F.col("value")
    scaled = F.when(is_micros, value / 1000).when(is_gigabits, value * 1000)
    unit = F.when(is_micros, LATENCY.unit).when(is_gigabits, THROUGHPUT.unit)
    repaired = normalized.withColumns(
        {
            "timestamp": F.when(is_millis, F.col("seconds")).otherwise(
                F.col("timestamp")
            ),
            "value": F.coalesce(F.when(is_finite("value"), scaled), value),
            "unit": F.coalesce(unit, "unit"),
        }
    )
    flags = (
        _is_changed("test") | _is_changed("metric"),
        _is_changed("timestamp"),
        _is_changed("unit"),
    )
    return repaired.withColumns(dict(zip(REPAIR_FLAGS, flags))).drop("seconds")


def _matches_normalized_name(column: str, name: str) -> Column:
    normalized = F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return normalized == name.lower()


def _is_changed(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col("was")[column])
