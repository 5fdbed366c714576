"""Column expressions for non-finite values, rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.expr(f"abs({column}) < double('inf')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null, keeping the column name."""
    return F.when(is_finite(column), F.col(column)).alias(column)


def round_to(number: Column, decimals: int) -> Column:
    """Round to ``decimals`` places via the double ``number * 10^decimals``, half away from zero.

    ``F.round(number, decimals)`` would round the decimal representation instead, turning 1.005
    into 1.01 even though the double is slightly less than 1.005.
    """
    scale = float(10**decimals)
    return F.round(number * scale) / scale


def format_decimal(number: Column, decimals: int) -> Column:
    """Format a number without an exponent or trailing zeros, e.g. ``106`` or ``10.5``."""
    return F.call_function("format_number", number, F.lit("0." + "#" * decimals))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``, preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)
