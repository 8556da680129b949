"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr, month, trunc, when, year

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def reporting_date(day: date | str) -> date:
    """Resolve a date object, an ISO date string or "today" to a date."""
    if isinstance(day, date):
        return day
    return date.today() if day == "today" else date.fromisoformat(day)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, both TIMESTAMP_NTZ.

    `timestamp_diff` is avoided because it interprets both timestamps in the session time zone,
    which shifts those that fall in a daylight saving gap.
    """
    seconds = (end - start).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def day_of(col_name: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(day_of(col_name), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates; negative if `end` comes first."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def whole_months_between(start: Column, end: Column) -> Column:
    """Count the complete months between two dates; negative if `end` comes first.

    A month is complete once the earlier date's day of month is reached, so 31 May to 30 June is 0.
    """
    start_day = dayofmonth(start)
    end_day = dayofmonth(end)
    partial_month_adjustment = (
        when((start <= end) & (end_day < start_day), 1)
        .when((start > end) & (start_day < end_day), -1)
        .otherwise(0)
    )
    return calendar_months_between(start, end) - partial_month_adjustment
