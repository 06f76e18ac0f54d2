"""Durations, UTC dates and calendar labels, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from leadline.functions.numbers import as_column, floor_divide

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds({0}) / 86400)))"
_YEAR = "lpad(string(year({0})), 4, '0')"
_MONTH = "lpad(string(month({0})), 2, '0')"
_WEEK = "lpad(string((dayofyear({0}) + 7 - dayofweek({0})) div 7), 2, '0')"
_YEAR_MONTH = f"{_YEAR} || '-' || {_MONTH}"

# An ISO 8601 timestamp with seconds, at most six fractional digits and an explicit offset of up to 18 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(timestamp - EPOCH)))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a strict ISO 8601 string as a timestamp, returning null for any other input.

    Spark's own cast also accepts padding, partial dates and timestamps without a time zone, which
    would turn malformed values into plausible ones.
    """
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional 24-hour days, negative if `end` is before `start`."""
    return micros_between(start, end) / MICROS_PER_DAY


def sum_micros_as_days(micros: Column | str) -> Column:
    """Sum microseconds and convert to days. Sums as a double because a long overflows at 10^8 days."""
    return F.sum(as_column(micros).cast("double")) / MICROS_PER_DAY


def period_number(timestamp_col: Column | str, period_length: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor_divide(unix_micros(timestamp_col), to_micros(period_length))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(_UTC_DATE.format(timestamp_col))


def day_start(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(date_col) * MICROS_PER_DAY)


def year_label(date_col: str) -> Column:
    """Format a date column as 'YYYY'."""
    return expr(_YEAR.format(date_col))


def month_label(date_col: str) -> Column:
    """Format a date column as 'MM'."""
    return expr(_MONTH.format(date_col))


def week_label(date_col: str) -> Column:
    """Format a date column as 'WW'. Weeks start on Sunday; days before the year's first Sunday are week 00."""
    return expr(_WEEK.format(date_col))


def year_month_label(date_col: str) -> Column:
    """Format a date column as 'YYYY-MM'."""
    return expr(_YEAR_MONTH.format(date_col))


def year_week_label(date_col: str) -> Column:
    """Format a date column as 'YYYY-WW'."""
    return expr(f"{_YEAR} || '-' || {_WEEK}".format(date_col))


def utc_month(timestamp_col: str) -> Column:
    """Format a timestamp column as 'YYYY-MM' in UTC."""
    return expr(_YEAR_MONTH.format(_UTC_DATE.format(timestamp_col)))


def format_utc_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp column as 'YYYY-MM-DD hh:mm:ss' in UTC, including any fractional seconds."""
    since_epoch = f"unix_micros(`{timestamp_col}`) * interval 1 microsecond"
    return expr(f"string(timestamp_ntz'1970-01-01 00:00:00' + {since_epoch})")
