"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp into a timezone-aware datetime, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def subtract_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Subtract exactly ``duration`` from ``timestamp``, regardless of DST changes in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) - to_micros(duration))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond the precision of a double."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def period_no(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return timestamp_micros(period_no(timestamp, HOUR) * to_micros(HOUR))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_day(timestamp), "month")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), to_micros(MILLISECOND))
