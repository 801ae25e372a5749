"""Forecast next-hour thunderstorms for each grid cell from nearby stations.

The stations have no lightning sensors, so a thunderstorm is defined as heavy rain and a strong gust
in the same reading. Each cell's features are aggregated over the cell and its eight neighbors.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import local_date
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import RAIN_RATE_THRESHOLD
from isohyet.models.linear import (
    Formula,
    LinearModel,
    fit,
    log_rain_intensity,
    quantize,
    time_of_day_features,
)
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import by_station_hour
from isohyet.operators.maps import grid_cell, explode_neighbor_cells

HEAVY_RAIN_RATE = 7.6
STRONG_GUST = 30
CELLS_PER_DEGREE = 10

_STORM_CONDITION = (
    f"precipitation_rate >= {HEAVY_RAIN_RATE} AND wind_gust_high >= {STRONG_GUST}"
)
_LATE_HOUR_FILTER = "FILTER (WHERE minute(obs_time_local) >= 40)"

# Aggregates per station-hour. Each cell averages these over its nearby stations, so stations are
# weighted equally regardless of reporting frequency.
_STORM_INDICATORS = {
    "struck": f"max(int({_STORM_CONDITION}))",
    "wet": f"avg(int(precipitation_rate >= {RAIN_RATE_THRESHOLD}))",
    "late_rain": f"max(precipitation_rate) {_LATE_HOUR_FILTER}",
    "humidity": "avg(humidity_avg) FILTER (WHERE humidity_avg BETWEEN 0 AND 100)",
    "moistening": f"avg(humidity_avg) {_LATE_HOUR_FILTER} - avg(humidity_avg)",
    "gust": "avg(wind_gust_high)",
}

FORMULA = Formula(
    {
        "struck_here": "struck_here",
        "struck_around": quantize("struck", 0, 1, 0.25),
        "wet": quantize("wet", 0, 1, 0.25),
        "late_rain": log_rain_intensity("late_rain"),
        "humidity": quantize("humidity", 0, 100, 10),
        "moistening": quantize("moistening", -9, 9, 3),
        "gust": quantize("gust", 0, 60, 10),
        **time_of_day_features("forecast_hour"),
    }
)


def examples(observations: DataFrame, positions: DataFrame) -> DataFrame:
    """Build neighborhood features and the next hour's ``label`` for each cell-hour with a station.

    The label is null if no station in the cell has sufficient data for the next hour.
    """
    station_hours = (
        by_station_hour(filter_valid_readings(observations))
        .agg(*alias_columns(**_STORM_INDICATORS))
        .join(
            positions.select("station_id", *grid_cell(CELLS_PER_DEGREE)), "station_id"
        )
    )
    cell_hours = (
        explode_neighbor_cells(station_hours)
        .groupBy("grid_y", "grid_x", "hour_start")
        .agg(
            *alias_columns(
                occupied="bool_or(own_cell)",
                nearby_stations="count(*)",
                struck_here="max(struck) FILTER (WHERE own_cell)",
                **{indicator: f"avg({indicator})" for indicator in _STORM_INDICATORS},
            )
        )
        .where("occupied")
        .withColumn("forecast_hour", F.expr("hour_start + INTERVAL 1 HOUR"))
    )
    cell_window = Window.partitionBy("grid_y", "grid_x").orderBy("hour_start")
    has_next_hour = F.lead("hour_start").over(cell_window) == F.col("forecast_hour")
    return cell_hours.withColumn(
        "label", F.when(has_next_hour, F.lead("struck_here").over(cell_window))
    )


def train(cell_hours: DataFrame, cutoff: date) -> LinearModel:
    training_data = cell_hours.where("label IS NOT NULL").where(
        local_date("forecast_hour") < cutoff
    )
    return fit(training_data, FORMULA, "label", logistic=True)


def score(cell_hours: DataFrame, model: LinearModel, since: date) -> DataFrame:
    """Return the forecast and cell center coordinates for each cell-hour from ``since`` onward."""
    cell_center = alias_columns(
        latitude=f"(grid_y + 0.5D) / {CELLS_PER_DEGREE}",
        longitude=f"(grid_x + 0.5D) / {CELLS_PER_DEGREE}",
    )
    return cell_hours.where(local_date("forecast_hour") >= since).select(
        "forecast_hour",
        "grid_y",
        "grid_x",
        *cell_center,
        "nearby_stations",
        model.predict().alias("probability"),
        "label",
    )
