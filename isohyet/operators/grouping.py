"""Common groupings for station-level aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from isohyet.functions.clock import HOUR, local_date, period_start
from isohyet.functions.columns import ColumnOrName

STATION_DAY = ("station_id", "obs_date")
STATION_HOUR = ("station_id", "hour_start")


def by_station_day(
    df: DataFrame, *extra_keys: ColumnOrName, date: str = "obs_date"
) -> GroupedData:
    """Group by station and local date."""
    return df.groupBy("station_id", local_date().alias(date), *extra_keys)


def by_station_hour(df: DataFrame, *extra_keys: ColumnOrName) -> GroupedData:
    """Group by station and the start of the local clock hour."""
    return df.groupBy("station_id", period_start(HOUR).alias("hour_start"), *extra_keys)
