"""UTC time arithmetic that is independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime.

    Collecting the timestamp directly would lose its time zone.
    """
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return timestamp.astimezone(UTC).date()


def instant(timestamp: datetime | None) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    if timestamp is None:
        return F.lit(None).cast("timestamp")
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.timestamp_micros(F.lit(to_micros(timestamp - EPOCH)))


def subtract_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Subtract an exact duration from a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) - to_micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str, fraction: bool = False) -> Column:
    """A timestamp written like ``2024-01-05T10:00:00Z``, with its fraction only on request."""
    unit, to_epoch = (
        ("MICROSECOND", F.unix_micros) if fraction else ("SECOND", F.unix_seconds)
    )
    timestamp_ntz = F.timestamp_add(
        unit, to_epoch(timestamp), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return F.concat(
        F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
