"""Epoch-based UTC timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

WINDOW_SECONDS = 5
"""Window duration of the streaming detector."""

_EPOCH = datetime.fromtimestamp(0, UTC)
_EARLIEST = datetime.min.replace(tzinfo=UTC)
_LATEST = datetime.max.replace(tzinfo=UTC)


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned interval of the given length."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


def ceil_to_second(ts: Column | str) -> Column:
    """Return the first whole second at or after ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros + F.pmod(-micros, MICROS_PER_SECOND))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, clamped to the range Python supports."""
    return _EPOCH + min(
        max(timedelta(microseconds=micros), _EARLIEST - _EPOCH), _LATEST - _EPOCH
    )


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal, avoiding the Julian calendar conversion applied to ``datetime`` literals."""
    return F.timestamp_micros(F.lit(micros))


def day_span(day: date) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a UTC day."""
    start = datetime.combine(day, time(), UTC)
    return start, from_micros(to_micros(start) + DAY * MICROS_PER_SECOND)
