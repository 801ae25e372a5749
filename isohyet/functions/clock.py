"""Date and time arithmetic on a station's local wall-clock time.

Local times are ``timestamp_ntz`` values with second precision. These functions avoid conversions through
the session time zone (unlike ``date_trunc`` and ``timestampdiff``), so results are the same wherever a job runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 3600
DAY = 86400

# A datetime, an ISO string, or a (year, month, day, hour, minute, second) sequence.
LocalTime = datetime | str | Sequence[int]


def local_date(time: ColumnOrName = "obs_time_local") -> Column:
    return F.to_date(time)


def month_start(time: ColumnOrName = "obs_time_local") -> Column:
    return F.trunc(F.to_date(time), "month")


def wall_seconds(time: ColumnOrName = "obs_time_local") -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00."""
    return F.unix_timestamp(time)


def from_wall_seconds(seconds: ColumnOrName) -> Column:
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return wall_seconds(end) - wall_seconds(start)


def period_index(period_seconds: int, time: ColumnOrName = "obs_time_local") -> Column:
    """Return the index of the fixed-length period that contains ``time``."""
    return F.floor(wall_seconds(time) / period_seconds)


def period_start(period_seconds: int, time: ColumnOrName = "obs_time_local") -> Column:
    return from_wall_seconds(period_index(period_seconds, time) * period_seconds)


def overlapping_periods(
    first_second: Column, last_second: Column, period_seconds: int
) -> Column:
    """Return the indices of all fixed-length periods that overlap an inclusive range."""
    return F.sequence(
        F.floor(first_second / period_seconds), F.floor(last_second / period_seconds)
    )


def time_of_day_radians(time: ColumnOrName = "obs_time_local") -> Column:
    """Return the time of day in radians: 0 at midnight and pi at noon."""
    return F.pmod(wall_seconds(time), F.lit(DAY)) * 2 * F.pi() / DAY


def calendar_parts(time: ColumnOrName = "obs_time_local") -> dict[str, Column]:
    return {
        "date": F.to_date(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "hour": F.hour(time),
        "minute": F.minute(time),
    }


def as_datetime(time: LocalTime) -> datetime:
    """Convert a local time to a naive datetime. Raise ValueError if it is invalid or timezone-aware."""
    if isinstance(time, str):
        time = datetime.fromisoformat(time)
    elif not isinstance(time, datetime):
        time = datetime(*time)
    if time.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {time}")
    return time


def timestamp_ntz_literal(time: LocalTime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(datetime)`` would apply the system time zone."""
    return F.lit(as_datetime(time).isoformat()).cast("timestamp_ntz")
