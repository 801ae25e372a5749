"""Lookup joins that add names, locations and climate normals. Unmatched rows get nulls.

These joins run on aggregated data, so station key skew is not a concern. The station tables grow
with the network, so they have no broadcast hint: Spark broadcasts them only while they are below
its auto-broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_station_details(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station registry details. Identical entries are deduplicated; conflicting ones each yield a row."""
    return df.join(stations.distinct(), "station_id", "left")


def with_neighborhood(df: DataFrame, neighborhood_names: DataFrame) -> DataFrame:
    return df.join(neighborhood_names, "station_id", "left")


def with_country(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add one country per station, using the first in sort order if the registry lists several."""
    countries = stations.groupBy("station_id").agg(F.min("country").alias("country"))
    return df.join(countries, "station_id", "left")


def with_normals(
    df: DataFrame, monthly_normals: DataFrame, date_column: str = "obs_date"
) -> DataFrame:
    """Join climate normals by month. With one row per month, at most twelve rows are broadcast."""
    normals = F.broadcast(monthly_normals.where("month_no BETWEEN 1 AND 12"))
    return df.join(normals, F.month(date_column) == F.col("month_no"), "left").drop(
        "month_no"
    )
