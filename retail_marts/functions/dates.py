"""Date and time helpers that use UTC, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def day_of(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def year_and_month(timestamp: Column) -> dict[str, Column]:
    """Return the ``year`` and ``month`` columns of a timestamp, for use with ``withColumns``."""
    day = day_of(timestamp)
    return {"year": year(day), "month": month(day)}


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return lit(datetime.combine(day, time.min, UTC))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
