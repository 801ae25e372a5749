"""Jobs that compute per-station temperature and wind statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.weather import is_windy
from isohyet.operators import clipping, maps, sketches, temperature, wind
from isohyet.sources.tables import read_observations, read_table


def rows_at_daily_minimum(spark: SparkSession, source: str) -> DataFrame:
    """Return all observations at the daily minimum temperature, heat index or wind chill."""
    return temperature.rows_at_daily_minimum(read_observations(spark, source))


def temperature_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Compare each station's daily low, high and mean temperature with the monthly normals."""
    normals = read_table(spark, source, "monthly_normals")
    return temperature.anomalies(read_observations(spark, source), normals)


def rolling_temperature_summary(
    spark: SparkSession, source: str, *, days: int = temperature.LOOK_BACK_DAYS
) -> DataFrame:
    """Compute the rolling temperature summary as of each date in a station's history."""
    return temperature.rolling_summary(read_observations(spark, source), days)


def monthly_climate_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize mean lows and highs, their normals, and rainfall per station and month."""
    normals = read_table(spark, source, "monthly_normals")
    return temperature.monthly_climate(read_observations(spark, source), normals)


def warm_spells(spark: SparkSession, source: str, *, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which a station's high was above the normal high."""
    normals = read_table(spark, source, "monthly_normals")
    return temperature.find_warm_spells(
        read_observations(spark, source), normals, min_days
    )


def diurnal_temperature_cycle(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median and spread of temperature per station and hour of day."""
    return temperature.diurnal_cycle(read_observations(spark, source))


def station_diurnal_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a diurnal temperature curve per station to compare mean, amplitude and phase."""
    return temperature.fit_diurnal_cycle(read_observations(spark, source))


def heat_index_exposure(
    spark: SparkSession, source: str, *, threshold: float = 40
) -> DataFrame:
    """Measure how long the heat index stayed dangerously high on each station-day."""
    return temperature.heat_exposure(read_observations(spark, source), threshold)


def clipped_temperature_stats(
    spark: SparkSession, source: str, *, deviations: float = 3
) -> DataFrame:
    """Compute monthly temperature statistics using sigma clipping instead of provider QC."""
    return clipping.sigma_clipped_stats(read_observations(spark, source), deviations)


def filled_temperature_map(
    spark: SparkSession, source: str, *, rings: int = 3
) -> DataFrame:
    """Map daily highs onto a grid and fill nearby cells that have no station."""
    return maps.filled_temperature_grid(read_observations(spark, source), rings=rings)


def compass_wind_rose(spark: SparkSession, source: str) -> DataFrame:
    """Compute each station's long-term wind statistics for the eight compass points."""
    return wind.compass_rose(read_table(spark, source, "measurements"))


def daily_prevailing_wind(spark: SparkSession, source: str) -> DataFrame:
    """Compute the circular and arithmetic mean wind direction per station-day."""
    return wind.daily_prevailing(read_observations(spark, source, where=is_windy()))


def approx_reading_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the network's monthly percentiles of temperature, heat index, gust and pressure."""
    return sketches.monthly_percentiles(read_table(spark, source, "measurements"))


def approx_rolling_gust_percentile(
    spark: SparkSession, source: str, *, days: int = wind.LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate the rolling 95th percentile gust per station-day, used as a windy-day threshold."""
    return sketches.rolling_gust_percentile(
        read_observations(spark, source, where=is_windy()), days
    )
