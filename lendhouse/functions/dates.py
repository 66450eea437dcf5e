"""Date arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Several Spark date functions convert through the session time zone, which shifts wall-clock times
around daylight saving transitions. These helpers avoid that, so results are the same in every time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendhouse.functions import as_column


def instant(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"Warehouse times carry no time zone, but got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def calendar_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def is_on_date(timestamp: Column | str, day: date) -> Column:
    """Check whether a timestamp falls on `day`, using a range predicate for Parquet and database pushdown."""
    midnight = datetime.combine(day, time.min)
    timestamp = as_column(timestamp)
    return (timestamp >= instant(midnight)) & (
        timestamp < instant(midnight + timedelta(days=1))
    )


def period_start(timestamp: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the start of its 'month', 'quarter' or 'year'."""
    return F.trunc(calendar_date(timestamp), unit).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return period_start(timestamp, "month")


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a `month_number` value to the timestamp at the start of that month."""
    return F.add_months(
        F.expr("DATE '2000-01-01'"), as_column(month_index) - 2000 * 12
    ).cast("timestamp_ntz")


def age_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age in whole years, truncated toward zero. Leap-day birthdays fall on 1 March in non-leap years."""

    def to_yyyymmdd(day: Column | str) -> Column:
        return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)

    return ((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(calendar_date(end), calendar_date(start))


def add_days(timestamp: Column | str, days: Column) -> Column:
    """Add days to a timestamp, preserving the wall-clock time."""
    return as_column(timestamp) + F.make_dt_interval(days.cast("int"))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    elapsed = as_column(timestamp) - instant(datetime(1970, 1, 1))
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `epoch_micros`."""
    return duration // timedelta(microseconds=1)


def timestamp_text(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
