"""Time arithmetic on columns, independent of the session time zone.

Window starts, hours and days are computed from epoch microseconds, so a job
gives the same answer whatever ``spark.sql.session.timeZone`` says.  Comparisons
use whole microseconds; the inputs carry whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "ms": MICROS_PER_MS,
    "millisecond": MICROS_PER_MS,
    "milliseconds": MICROS_PER_MS,
    "s": MICROS_PER_SECOND,
    "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "hours": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY,
    "day": MICROS_PER_DAY,
    "days": MICROS_PER_DAY,
}


def to_micros(duration: int | str) -> int:
    """Parse a duration such as ``"5 seconds"`` or ``"1 ms"`` into microseconds.

    An ``int`` is taken as microseconds already.
    """
    if isinstance(duration, int):
        return duration
    number, unit = duration.strip().split()
    return int(float(number) * _UNITS[unit.lower()])


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_to(ts: Column | str, size: int | str) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``size`` holding ``ts``."""
    size_us = to_micros(size)
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def plus(ts: Column | str, duration: int | str) -> Column:
    """``ts`` shifted by a fixed duration."""
    return F.timestamp_micros(micros(ts) + F.lit(to_micros(duration)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    us = micros(ts)
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
