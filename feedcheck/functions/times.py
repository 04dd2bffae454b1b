"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def resolve_utc_now(now: datetime | None = None) -> datetime:
    """Return `now` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of minutes from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / 1e6 / 60


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(HOUR_MICROS)))


def utc_midnight_plus_hours(day: Column, hours: int) -> Column:
    """Return the timestamp `hours` hours after 00:00 UTC on `day`."""
    return timestamp_micros(
        unix_date(day).cast("bigint") * DAY_MICROS + hours * HOUR_MICROS
    )
