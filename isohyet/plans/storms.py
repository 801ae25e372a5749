"""Storm and rainfall analysis jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.clock import LocalTime, local_date
from isohyet.functions.weather import is_wet
from isohyet.operators import maps, rainfall, sketches, storm_tracks, storms
from isohyet.operators.filters import in_time_range
from isohyet.operators.proximity import station_positions
from isohyet.plans.reports import STORM_END, STORM_START
from isohyet.sources.tables import read_observations, read_table


def daily_min_pressure(
    spark: SparkSession,
    source: str,
    *,
    start: LocalTime = STORM_START,
    end: LocalTime = STORM_END,
) -> DataFrame:
    """Return each station's daily minimum pressure over a storm period, along with the maximum."""
    observations = read_observations(spark, source).where(in_time_range(start, end))
    return storms.daily_min_pressure(observations)


def conditions_at_peak_gust(
    spark: SparkSession, source: str, *, reading: str = "wind_gust_avg"
) -> DataFrame:
    """Return the full row with the maximum ``reading`` (wind gust by default) for each station-day."""
    observations = read_observations(spark, source).select(
        local_date().alias("obs_day"), "*"
    )
    return storms.row_at_maximum(observations, ["station_id", "obs_day"], reading)


def storm_station_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank stations by peak gust within each named storm."""
    periods = read_table(spark, source, "storm_periods")
    return storms.rank_stations(read_observations(spark, source), periods)


def storm_rainfall_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each station's total rainfall and wettest day for each named storm."""
    periods = read_table(spark, source, "storm_periods")
    return rainfall.storm_totals(read_observations(spark, source), periods)


def storm_track_estimate(
    spark: SparkSession, source: str, *, step_hours: int = 6
) -> DataFrame:
    """Estimate each named storm's track, speed and heading from its arrival times at the stations."""
    stations, periods = (
        read_table(spark, source, name) for name in ("stations", "storm_periods")
    )
    return storm_tracks.build_storm_tracks(
        read_observations(spark, source), stations, periods, step_hours
    )


def pressure_falls(spark: SparkSession, source: str, *, hours: int = 3) -> DataFrame:
    """Find each station-day's steepest pressure drop, an indicator of an approaching storm."""
    return storms.pressure_falls(read_observations(spark, source), hours)


def hourly_rainfall(spark: SparkSession, source: str) -> DataFrame:
    """Convert cumulative gauge totals to hourly rainfall, handling counter resets."""
    return rainfall.hourly(read_observations(spark, source))


def peak_rainfall_durations(
    spark: SparkSession, source: str, *, minutes: Sequence[int] = (60, 180, 1440)
) -> DataFrame:
    """Find each station's maximum rolling rainfall total for each window duration."""
    return rainfall.peak_rainfall_by_duration(read_observations(spark, source), minutes)


def rain_events(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each station's history into rain events, with their peak and preceding dry period."""
    return rainfall.find_rain_events(read_observations(spark, source, where=is_wet()))


def rain_systems(spark: SparkSession, source: str) -> DataFrame:
    """Cluster rain at adjacent locations and hours into systems, with their duration, extent and peak."""
    return maps.find_rain_systems(read_observations(spark, source, where=is_wet()))


def rainfall_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up each month's daily rainfall to neighborhood, country and network level."""
    lookups = (
        read_table(spark, source, name) for name in ("stations", "neighborhood_names")
    )
    return rainfall.rollup(read_observations(spark, source), *lookups)


def rainfall_grid_map(
    spark: SparkSession, source: str, *, max_km: float = 10
) -> DataFrame:
    """Interpolate the stations' daily rainfall totals onto a regular grid."""
    positions = station_positions(read_table(spark, source, "stations"))
    return maps.rainfall_grid(
        read_observations(spark, source), positions, max_km=max_km
    )


def approx_rainfall_rarity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how rare each wet station-day's rainfall is across the network."""
    return sketches.rainfall_rarity(read_observations(spark, source))
