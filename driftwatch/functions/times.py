"""UTC timestamp and date helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.days import DateRange

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def day_start(day: date) -> int:
    """Return the start of ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


# Epoch seconds outside this range come from unset clocks or were written in milliseconds.
PLAUSIBLE_DAYS = DateRange(date(2000, 1, 1), date(2099, 12, 31))
_PLAUSIBLE_FROM = day_start(PLAUSIBLE_DAYS.first)
_PLAUSIBLE_UNTIL = day_start(PLAUSIBLE_DAYS.last) + SECONDS_PER_DAY


def epoch_to_timestamp(column: str) -> Column:
    """Convert epoch seconds to a timestamp rounded to the microsecond, or null if implausible."""
    is_plausible = f"{column} >= {_PLAUSIBLE_FROM} AND {column} < {_PLAUSIBLE_UNTIL}"
    return F.expr(
        f"CASE WHEN {is_plausible} THEN timestamp_micros(floor({column} * 1e6 + 0.5)) END"
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def slot_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Truncate a timestamp to the start of its bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """A timestamp as ``2024-01-14 11:19:46.59+00``, without trailing zeros in the fraction."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.concat(utc_ntz.cast("string"), F.lit("+00"))


def parse_iso_date(column: str) -> Column:
    """Parse a ``YYYY-MM-DD`` string as a date, returning null for any other input."""
    text = F.col(column)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def time_within(column: str, days: DateRange) -> Column:
    """Check whether a timestamp is within ``days``, in a form that supports Parquet pushdown."""
    timestamp, in_range = F.col(column), F.lit(True)
    if days.first:
        in_range &= timestamp >= F.timestamp_seconds(F.lit(day_start(days.first)))
    if days.last:
        in_range &= timestamp < F.timestamp_seconds(
            F.lit(day_start(days.last) + SECONDS_PER_DAY)
        )
    return in_range


def epoch_pushdown_filter(column: str, days: DateRange) -> Column:
    """Build a range predicate on epoch seconds that covers all of ``days``.

    Unlike a filter on `epoch_to_timestamp`, this can be pushed down to the scan. The range starts
    one second early because rounding may move a sample past midnight.
    """
    low = day_start(days.first) - 1 if days.first else _PLAUSIBLE_FROM
    high = day_start(days.last) + SECONDS_PER_DAY if days.last else _PLAUSIBLE_UNTIL
    return F.expr(f"{column} >= {low} AND {column} <= {high}")


def dates_between(first: Column, last: Column, bounds: DateRange) -> Column:
    """Return the dates from ``first`` to ``last`` within ``bounds``, or null if there are none."""
    if bounds.first:
        first = F.greatest(first, F.lit(bounds.first))
    if bounds.last:
        last = F.least(last, F.lit(bounds.last))
    return F.when(first <= last, F.sequence(first, last))
