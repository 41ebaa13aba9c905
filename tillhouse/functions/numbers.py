"""Exact arithmetic for money and rates, and strict number parsing. Rounding is HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod, when

from tillhouse.functions import ColumnOrName, as_column


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide counts or monetary amounts, rounding exactly to ``scale`` places. Return null on division by zero.

    Spark's decimal division already rounds, which can cause double-rounding errors. Truncating the
    quotient to ``scale + 1`` places first never moves it across the rounding midpoint.
    """
    factor = 10 ** (scale + 1)
    scaled = as_column(numerator).cast("decimal(32,2)") * factor
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(truncated / factor, scale)


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 1) -> Column:
    return safe_divide(as_column(part) * 100, total, scale)


def rounded_mean(col: ColumnOrName, scale: int) -> Column:
    """Aggregate non-null values to their mean, rounded exactly to ``scale`` decimal places."""
    return safe_divide(F.sum(col), count(col), scale)


def precise_mean(col: ColumnOrName) -> Column:
    """Aggregate decimals to their mean as a double. ``avg`` would keep only four extra decimal places."""
    return try_divide(F.sum(col), count(col)).cast("double")


def null_to_zero(col: ColumnOrName) -> Column:
    return coalesce(col, lit(0))


def bytes_to_kilobytes(size_bytes: ColumnOrName) -> Column:
    """Convert bytes to kilobytes, rounded to two places. Dividing by 1024 is exact in binary floating point."""
    return F.round(as_column(size_bytes) / 1024, 2)


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Return null for exponents, thousands separators or non-numeric text."""
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def parse_money(text: ColumnOrName) -> Column:
    """Parse a decimal amount with up to twelve integer and two fractional digits. Return null otherwise."""
    return _cast_if_matches(text, r"-?[0-9]{1,12}(\.[0-9]{1,2})?", "decimal(14,2)")


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of one to nine digits as an integer. Return null otherwise."""
    return _cast_if_matches(text, "[0-9]{1,9}", "int")
