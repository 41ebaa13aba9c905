"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    floor,
    lit,
    month,
    signum,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

# English month abbreviations used in access logs and report columns.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_LOG_TIME = rf"\A\[[0-9]{{2}}/(?:{'|'.join(MONTHS)})/{_YEAR}(?::[0-9]{{2}}){{3}} [+-][0-9]{{4}}\]\z"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null if it is malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_access_log_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``[31/Dec/2024:23:59:59 +0100]``. Return null if it is malformed or invalid."""
    text = as_column(text)
    return when(
        text.rlike(_LOG_TIME),
        try_to_timestamp(text, lit("'['dd/MMM/yyyy:HH:mm:ss xx']'")),
    )


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate to the UTC hour. ``date_trunc`` would differ in session time zones with half-hour offsets."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def format_year_month(date_col: ColumnOrName) -> Column:
    return date_format(date_col, "yyyy-MM")


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def is_in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check the year with a range predicate, which allows Parquet data skipping, unlike ``year(date_col) = year``."""
    return as_column(date_col).between(date(year, 1, 1), date(year, 12, 31))


def days_before(as_of: date, date_col: ColumnOrName) -> Column:
    """Count the days from ``date_col`` to ``as_of``; negative if ``date_col`` is later."""
    return datediff(lit(as_of), date_col)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def completed_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the fully elapsed months from ``start`` to ``end``; negative if ``end`` is earlier."""
    sign = signum(datediff(end, start)).cast("int")
    is_partial_month = (dayofmonth(end) - dayofmonth(start)) * sign < 0
    return calendar_months_between(start, end) - sign * is_partial_month.cast("int")
