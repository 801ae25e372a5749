"""Row filters that the jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import LocalTime, local_date, timestamp_ntz_literal
from isohyet.functions.columns import quoted
from isohyet.operators.joins import join_summary


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Turn NaN into null. Left alone, NaN wins every ``max`` and passes every lower bound."""
    columns = [
        (quoted(name), sql_type in ("double", "float"))
        for name, sql_type in rows.dtypes
    ]
    return rows.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if floating else name
            for name, floating in columns
        )
    )


def has_key() -> Column:
    return F.expr("station_id IS NOT NULL AND obs_time_local IS NOT NULL")


def filter_usable(measurements: DataFrame) -> DataFrame:
    """The rows that can be placed on a station's timeline, with NaN read as null."""
    return nan_as_null(measurements.where(has_key()))


def filter_by_stations(
    rows: DataFrame, stations: Sequence[str] | DataFrame | None
) -> DataFrame:
    """The rows of the given stations, as a list or a table of ids; None stands for all."""
    if stations is None:
        return rows
    if isinstance(stations, DataFrame):
        wanted = stations.select("station_id").distinct()
        return join_summary(rows, wanted, ["station_id"], "semi").select(*rows.columns)
    ids = [stations] if isinstance(stations, str) else list(stations)
    return rows.where(F.col("station_id").isin(ids))


def in_time_range(start: LocalTime, end: LocalTime) -> Column:
    """Whether the local time lies between two wall-clock times, both inclusive."""
    return F.col("obs_time_local").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def filter_valid_readings(observations: DataFrame, *readings: str) -> DataFrame:
    """The rows that passed the quality check and have all of ``readings``."""
    present = (f"{reading} IS NOT NULL" for reading in readings)
    return observations.where(" AND ".join(["qc_status = 1", *present]))


def with_latest_date(observations: DataFrame) -> DataFrame:
    """Add ``latest_date``: the date of the station's newest row, whatever its quality."""
    latest = observations.groupBy("station_id").agg(
        local_date(F.max("obs_time_local")).alias("latest_date")
    )
    return join_summary(observations, latest, ["station_id"], "left")


def filter_lookback_rows(observations: DataFrame, days: int) -> DataFrame:
    """The rows dated at most ``days`` before their station's latest date: ``days`` + 1 dates."""
    recent = with_latest_date(observations).where(
        local_date() >= F.date_sub("latest_date", days)
    )
    return recent.select(*observations.columns)


def days_before_latest(date: str = "obs_date") -> Column:
    """For rows already summarised by station and day: days until the station's latest date."""
    return F.datediff(F.max(date).over(Window.partitionBy("station_id")), date)


def filter_lookback_days(
    daily: DataFrame, days: int, date: str = "obs_date"
) -> DataFrame:
    """Like :func:`trailing_rows` for daily summaries, which spares a second scan and a join."""
    aged = daily.withColumn("_age", days_before_latest(date))
    return aged.where(F.col("_age") <= days).drop("_age")
