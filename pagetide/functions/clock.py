"""UTC date and time helpers that use epoch arithmetic to be independent of the session time zone.

An *epoch hour* counts whole hours since 1970-01-01 00:00 UTC, and an *epoch day* counts days.
The column functions accept a column name or an arbitrary SQL expression.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_micros

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def to_epoch_hour(dt: datetime) -> int:
    """Return the epoch hour containing ``dt``."""
    return (as_utc(dt) - EPOCH) // HOUR


def epoch_hour_to_datetime(epoch_hour: int) -> datetime:
    """Return the start of an epoch hour as a UTC datetime."""
    return EPOCH + epoch_hour * HOUR


def floor_divide(dividend: str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return expr(f"{_floor_to_multiple_sql(dividend, divisor)} div {divisor}")


def period_number(timestamp: str, duration: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_divide(f"unix_micros({timestamp})", to_micros(duration))


def period_start(timestamp: str, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return timestamp_micros(
        expr(_floor_to_multiple_sql(f"unix_micros({timestamp})", to_micros(duration)))
    )


def hour_start(epoch_hour: str) -> Column:
    """Return the start of an epoch hour as a timestamp."""
    return expr(f"timestamp_seconds(({epoch_hour}) * 3600L)")


def hour_of_day(epoch_hour: str) -> Column:
    """Return the UTC hour of day (0 to 23) for an epoch hour."""
    return expr(f"pmod({epoch_hour}, {HOURS_PER_DAY})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY))


def epoch_ms_to_string(epoch_ms: str) -> Column:
    """Epoch milliseconds as UTC text like ``2024-01-30 17:30:46``."""
    # TIMESTAMP_NTZ is formatted without conversion to the session time zone.
    timestamp_ntz = (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({epoch_ms}) * INTERVAL '0.001' SECOND"
    )
    return expr(f"substring_index(CAST({timestamp_ntz} AS string), '.', 1)")


def _floor_to_multiple_sql(number: str, multiple: int) -> str:
    return f"(({number}) - pmod({number}, {multiple}))"
