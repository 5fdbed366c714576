"""Parse and validate uploaded result lines, each expected to hold one sample as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.json_values import parse_object
from driftwatch.functions.times import utc_day
from driftwatch.sources import schemas

SAMPLE_FIELDS = (
    "sample_uri",
    "run_uri",
    "test",
    "metric",
    "value",
    "unit",
    "timestamp",
    "labels",
)
REQUIRED_STRING_FIELDS = ("sample_uri", "run_uri", "test", "metric")
UPLOAD_ORDER = ("uploaded_at", "file_path", "line_no")


def parse_lines(lines: DataFrame, all_bodies: bool = False) -> DataFrame:
    """Parse each line and validate it against the sample schema.

    Returns the upload order columns, the sample fields and a ``status`` of ``valid``, ``blank``
    or ``invalid``. Only invalid lines have a ``reason``. The raw ``body`` is retained only for
    invalid lines unless ``all_bodies`` is set.
    """
    missing = F.when(F.isnull("object.timestamp"), "timestamp is absent")
    for name in REQUIRED_STRING_FIELDS:
        missing = missing.when(
            F.expr(f"nvl(object.{name}, '') = ''"), f"{name} is absent or empty"
        )
    is_blank = F.trim("body") == ""
    is_invalid = F.isnotnull("reason")
    return (
        lines.select("*", parse_object("body", schemas.SAMPLES))
        .withColumn("reason", F.when(~is_blank, F.coalesce("fault", missing)))
        .select(
            *UPLOAD_ORDER,
            "object.*",
            F.when(is_blank, "blank")
            .when(is_invalid, "invalid")
            .otherwise("valid")
            .alias("status"),
            "reason",
            F.when(is_invalid | F.lit(all_bodies), F.col("body")).alias("body"),
        )
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the upload order columns and sample fields of the valid lines."""
    return parsed.filter("status = 'valid'").select(*UPLOAD_ORDER, *SAMPLE_FIELDS)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their location, error reason and raw text."""
    return parsed.filter("status = 'invalid'").select(*UPLOAD_ORDER, "reason", "body")


def get_first_uploads(lines: DataFrame, *aggs: Column) -> DataFrame:
    """Deduplicate by ``sample_uri``, keeping the first line in upload order.

    Any ``aggs`` are computed over all of a sample's lines, including duplicates.
    """
    fields = [
        name for name in SAMPLE_FIELDS if name in lines.columns and name != "sample_uri"
    ]
    first = F.min(F.struct(*UPLOAD_ORDER, *fields)).alias("first")
    return (
        lines.groupBy("sample_uri")
        .agg(first, *aggs)
        .select("*", "first.*")
        .drop("first")
    )


def is_late(window_days: int) -> Column:
    """Return whether a line was uploaded after the last alert window covering its ``day``."""
    return F.date_diff(utc_day("uploaded_at"), "day") >= window_days
