"""Date and timestamp helpers. Business dates are in UTC, regardless of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_date_sql(timestamp: str) -> str:
    """Return the SQL equivalent of :func:`utc_date`, for use in views."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def start_of_utc_date(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number, for month arithmetic in window functions."""
    return F.year(day) * 12 + F.month(day) - 1


def in_months(month_column: str, months: Collection[date]) -> Column:
    """Return a predicate that checks whether a month-start column is in ``months``."""
    date_literals = ", ".join(f"DATE '{month}'" for month in sorted(months))
    return F.expr(f"{month_column} IN ({date_literals})" if months else "false")


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of ``start`` through that of ``end``."""
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]
