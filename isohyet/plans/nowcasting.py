"""Jobs that validate rain nowcast labels and analyze rain precursors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.weather import is_wet
from isohyet.operators import labels, rainfall
from isohyet.operators.proximity import station_positions
from isohyet.sources.tables import read_observations, read_table

# Default date for the label audit, chosen because it had rain.
AUDIT_DAY = date(2023, 9, 28)


def rain_label_day_audit(
    spark: SparkSession, source: str, *, day: date = AUDIT_DAY
) -> DataFrame:
    """Return one day's rows with a positive 10-minute rain label, plus each label's source reading."""
    return labels.audit_positive_labels(read_observations(spark, source), day)


def rain_label_quality(spark: SparkSession, source: str) -> DataFrame:
    """Check each station's labels for class balance and targets that deviate from their nominal time."""
    return labels.label_quality(read_observations(spark, source))


def rain_within_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each observation by whether it rains at any time in the next 10, 20 and 30 minutes."""
    return labels.label_rain_within_horizons(read_observations(spark, source))


def rain_persistence_skill(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the persistence forecast (current weather continues) as a baseline for models."""
    return labels.persistence_skill(read_observations(spark, source))


def half_hour_tendencies(spark: SparkSession, source: str) -> DataFrame:
    """Compute 30-minute changes in temperature, humidity, pressure and solar radiation per observation."""
    return labels.tendencies(read_observations(spark, source))


def rain_onset_composite(spark: SparkSession, source: str) -> DataFrame:
    """Compute each station's mean conditions in the hour before rain onset, in 10-minute bins."""
    return rainfall.onset_composite(read_observations(spark, source))


def rain_lead_stations(
    spark: SparkSession, source: str, *, max_km: float = 15
) -> DataFrame:
    """Find neighbors that report rain shortly before each station, for use as leading indicators."""
    positions = station_positions(read_table(spark, source, "stations"))
    return rainfall.find_leading_stations(
        read_observations(spark, source, where=is_wet()), positions, max_km
    )
