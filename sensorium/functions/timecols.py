"""Time expressions on epoch milliseconds.

Event times arrive as epoch milliseconds from device clocks, some of them
wrong (0, the year 2000, seconds instead of milliseconds, years ahead).
Everything here is integer arithmetic on the milliseconds, so results do not
depend on the session time zone and are exact for every long value. A time
outside the years 1 to 9999 has no timestamp and yields null rather than an
overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 9999-12-31T23:59:59.999Z.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms: str | Column, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step_ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(step_ms).cast("bigint"))


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp, keeping the milliseconds."""
    ms = _col(ms)
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def ms_to_second(ms: str | Column) -> Column:
    """Timestamp of ``floor(ms / 1000)`` seconds: the whole-second event time."""
    return ms_to_timestamp(floor_to(ms, MS_PER_SECOND))


def bucket_start(ms: str | Column, step_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_ms`` that holds ``ms``."""
    return ms_to_timestamp(floor_to(ms, step_ms))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    ms = _col(ms)
    day = (floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.date_from_unix_date(day))


def timestamp_ms(ts: str | Column) -> Column:
    """A timestamp as epoch milliseconds, rounded down."""
    return F.unix_millis(_col(ts))


def utc_text(ts: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (session time zone, UTC in jobs)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
