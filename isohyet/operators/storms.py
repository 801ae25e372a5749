"""Weather extremes and their observation times. Ties resolve to the earliest time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import HOUR, local_date, period_index, wall_seconds
from isohyet.functions.columns import (
    max_with_time,
    min_with_time,
    alias_columns,
    round_half_up,
)
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import by_station_day
from isohyet.operators.joins import bloom_semi_join
from isohyet.operators.ordering import with_rank
from isohyet.operators.versions import OBSERVATION_KEY, top_rows
from isohyet.workspace import cut_lineage

TOTAL_RAINFALL = "Total Rainfall"
MINIMUM_PRESSURE = "Minimum Pressure"

# Maps the dashboard label of each daily maximum to its source column.
MAXIMA = {
    "Maximum Temperature": "temperature_avg",
    "Maximum Heat Index": "heat_index_avg",
    "Maximum Wind Speed": "wind_speed_avg",
    "Maximum Wind Gust": "wind_gust_avg",
    "Maximum Solar Radiation": "solar_radiation_high",
}
DASHBOARD_PARAMETERS = (TOTAL_RAINFALL, *MAXIMA)


def daily_extremes(
    observations: DataFrame, parameters: Sequence[str] = DASHBOARD_PARAMETERS
) -> DataFrame:
    """Return one row per station, day and parameter, computed in a single aggregation.

    An extreme is omitted on days with no value for it. Total rainfall is reported for every day, as
    the maximum of the gauge's running total, with the timestamp of the day's last observation.
    """
    entries = [
        F.struct(
            *alias_columns(
                obs_time_local=extreme["at"],
                recorded_data=extreme["value"],
                parameter=F.lit(label),
            )
        )
        for label, extreme in zip(parameters, map(_extreme_agg, parameters))
    ]
    daily = by_station_day(observations, date="obs_day").agg(
        F.array(*entries).alias("entries")
    )
    unpivoted = daily.select("station_id", "obs_day", F.inline("entries"))
    return unpivoted.where("obs_time_local IS NOT NULL")


def _extreme_agg(parameter: str) -> Column:
    if parameter == TOTAL_RAINFALL:
        return F.expr(
            "struct(max(obs_time_local) AS at, max(precipitation_total) AS value)"
        )
    if parameter == MINIMUM_PRESSURE:
        return min_with_time("pressure_min")
    if parameter not in MAXIMA:
        raise ValueError(f"unknown parameter: {parameter!r}")
    return max_with_time(MAXIMA[parameter])


def daily_min_pressure(observations: DataFrame) -> DataFrame:
    """Return the minimum ``pressure_min`` and its time for each station-day.

    The ``as_written_`` columns hold the daily maximum, for reconciling with older reports that
    published it as the minimum.
    """
    low = min_with_time("pressure_min")
    high = max_with_time("pressure_min")
    return by_station_day(
        observations.where("pressure_min IS NOT NULL"), date="obs_day"
    ).agg(
        *alias_columns(
            obs_time_local=low["at"],
            recorded_data=low["value"],
            parameter=F.lit(MINIMUM_PRESSURE),
            as_written_data=high["value"],
            as_written_time=high["at"],
        )
    )


def row_at_maximum(
    observations: DataFrame, keys: Sequence[str], reading: str
) -> DataFrame:
    """Return the full row with the maximum ``reading`` per group, breaking ties by earliest time, then lowest id.

    The maxima are computed first from only the key and reading columns, so that only matching rows are sorted.
    """
    candidates = observations.where(F.col(reading).isNotNull())
    maxima = candidates.groupBy(*keys).agg(F.max(reading))
    max_rows = bloom_semi_join(candidates, maxima, [*keys, reading])
    return top_rows(max_rows, keys, 1, F.desc(reading), "obs_time_local", "id").drop(
        "place"
    )


def storm_date_predicate(storm_periods: DataFrame, max_ranges: int = 64) -> Column:
    """Build a filter of literal date ranges covering every storm date, for predicate pushdown.

    If there are more than ``max_ranges`` storms, consecutive storms are merged into one range.
    """
    valid_periods = storm_periods.where(
        "start_local <= coalesce(end_local, start_local)"
    )
    ranges = (
        valid_periods.withColumn(
            "range", F.ntile(max_ranges).over(Window.orderBy("start_local"))
        )
        .groupBy("range")
        .agg(
            *alias_columns(
                first="string(min(date(start_local)))",
                after="if(every(end_local IS NOT NULL), string(max(date(end_local)) + 1), NULL)",
            )
        )
    )
    obs_time = F.col("obs_time_local")
    predicate = F.lit(False)
    for _, start, end_exclusive in ranges.collect():
        after_start = obs_time >= F.lit(start).cast("timestamp_ntz")
        predicate |= (
            after_start & (obs_time < F.lit(end_exclusive).cast("timestamp_ntz"))
            if end_exclusive
            else after_start
        )
    return predicate


def join_storm_periods(observations: DataFrame, storm_periods: DataFrame) -> DataFrame:
    """Inner join each observation to every storm period that contains it.

    Each period is exploded into the days of the year that it covers (at most 366, even if it is
    open-ended), which turns the range join into an equi-join.
    """
    start_date = "date(start_local)"
    end_date = "date(end_local)"
    days_of_year = f"""CASE
        WHEN end_local < start_local THEN NULL
        WHEN datediff({end_date}, {start_date}) < 365 THEN transform(sequence({start_date}, {end_date}), d -> dayofyear(d))
        ELSE sequence(1, 366) END"""
    return (
        observations.withColumn("_day", F.dayofyear(local_date()))
        .join(storm_periods.withColumn("_day", F.explode(F.expr(days_of_year))), "_day")
        .where(
            "obs_time_local BETWEEN start_local AND coalesce(end_local, obs_time_local)"
        )
        .drop("_day")
    )


def rank_stations(observations: DataFrame, storm_periods: DataFrame) -> DataFrame:
    """Rank stations by peak gust within each storm, including their minimum pressure and peak rain rate."""
    gust = max_with_time("wind_gust_avg")
    station_stats = (
        join_storm_periods(
            filter_valid_readings(observations).where(
                storm_date_predicate(storm_periods)
            ),
            storm_periods,
        )
        .groupBy("storm_id", "station_id", "storm_name")
        .agg(
            *alias_columns(
                readings="count(*)",
                peak_gust=gust["value"],
                peak_gust_time=gust["at"],
                lowest_pressure="min(pressure_min)",
                peak_rain_rate="max(precipitation_rate)",
            )
        )
    )
    return with_rank(cut_lineage(station_stats), "storm_id", "peak_gust", "gust_rank")


def pressure_falls(observations: DataFrame, hours: int = 3) -> DataFrame:
    """Return each station-day's largest pressure fall from the rolling maximum of the preceding ``hours``.

    Spark would rescan a sliding window frame for every row. Instead, time is bucketed into blocks of
    the frame's length, so that a frame is a prefix of one block plus a suffix of the previous one. A
    running maximum covers the prefix. For the suffix, each block carries forward the times at which
    its maximum drops as its readings expire from the frame.
    """
    frame_seconds = hours * HOUR
    readings = (
        filter_valid_readings(observations)
        .where("pressure_min > 0")
        .withColumn("block", period_index(frame_seconds))
    )
    block_window = Window.partitionBy("station_id", "block")

    # A pressure becomes its block's suffix maximum after the last occurrence of any higher pressure.
    higher_window = block_window.orderBy(F.desc("pressure_min")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_maxima = (
        readings.groupBy("station_id", "block", "pressure_min")
        .agg(F.max(wall_seconds()).alias("last_seen"))
        .withColumn(
            "since",
            F.coalesce(
                F.max("last_seen").over(higher_window) + 1,
                F.col("block") * frame_seconds,
            ),
        )
        .where("since <= last_seen")
        .selectExpr(
            "station_id",
            "block + 1 AS block",
            f"since + {frame_seconds} AS second",
            f"last_seen + {frame_seconds} AS expires",
            "pressure_min AS handed_on",
        )
    )
    per_timestamp = (
        readings.groupBy(*OBSERVATION_KEY, "block")
        .agg(*alias_columns(low="min(pressure_min)", high="max(pressure_min)"))
        .withColumn("second", wall_seconds())
    )
    time_window = block_window.orderBy("second")
    unexpired = F.max("expires").over(time_window) >= F.col("second")
    rolling_max = F.greatest(
        F.max("high").over(time_window),
        F.when(unexpired, F.min("handed_on").over(time_window)),
    )
    falls = (
        per_timestamp.unionByName(suffix_maxima, allowMissingColumns=True)
        .withColumn("fall", round_half_up(rolling_max - F.col("low"), 2))
        .where("low IS NOT NULL")
    )
    max_fall = max_with_time("fall")
    return by_station_day(falls).agg(
        *alias_columns(max_fall=max_fall["value"], fall_time=max_fall["at"])
    )
