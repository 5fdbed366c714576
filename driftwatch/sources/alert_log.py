"""The structured alert log: one JSON line ``{"message": ..., "labels": {alert fields}}`` per alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.json_values import NOT_AN_OBJECT, parse_object
from driftwatch.functions.numbers import finite_or_null

MESSAGE = "Benchmark Alert"
BATCH_SIZE = 100
ALERT_KEY = ("sample_uri", "test", "metric")


def log_entry(alerts: DataFrame, *top_level_columns: str) -> Column:
    """Serialize each alert as a JSON line, with ``top_level_columns`` outside ``labels``.

    Nulls are omitted, as are NaN and infinite label values, which JSON cannot represent.
    """
    labels = [
        finite_or_null(name) if data_type == "double" else name
        for name, data_type in alerts.dtypes
        if name not in top_level_columns
    ]
    message = F.lit(MESSAGE).alias("message")
    return F.to_json(
        F.struct(message, *top_level_columns, F.struct(*labels).alias("labels"))
    ).alias("value")


def log_lines(alerts: DataFrame) -> DataFrame:
    """Return the log entries for file-backed alerts, oldest sample first."""
    # Break ties by row ID so that the sort can spread duplicates of one sample across partitions.
    indexed_alerts = alerts.withColumn("_place", F.monotonically_increasing_id())
    return indexed_alerts.orderBy("sample_timestamp", "sample_uri", "_place").select(
        log_entry(alerts)
    )


def parse_log(log: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding the alert key columns, ``malformed`` and ``is_alert``."""
    key_schema = ", ".join(f"{name} string" for name in ALERT_KEY)
    has_key = F.expr(
        " AND ".join(f"object.labels.{name} IS NOT NULL" for name in ALERT_KEY)
    )
    is_alert = F.isnull("fault") & F.col("object.message").eqNullSafe(MESSAGE) & has_key
    return log.select(
        "*", parse_object("payload", f"message string, labels struct<{key_schema}>")
    ).select(
        *log.columns,
        "object.labels.*",
        F.col("fault").eqNullSafe(NOT_AN_OBJECT).alias("malformed"),
        is_alert.alias("is_alert"),
    )
