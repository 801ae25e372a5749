"""Forecast each station's next-hour mean temperature by predicting the change from the current hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import HOUR, local_date, seconds_between
from isohyet.functions.weather import RAIN_RATE_THRESHOLD
from isohyet.models.linear import (
    Formula,
    LinearModel,
    fit,
    quantize,
    time_of_day_features,
)
from isohyet.operators.grouping import STATION_HOUR
from isohyet.operators.temperature import hourly_means

FORMULA = Formula(
    {
        "last_change": quantize("avg_temp - previous_temp", -5, 5, 0.5),
        "closing": quantize("closing_temp - avg_temp", -3, 3, 0.25),
        "wet_share": quantize("wet_share", 0, 1, 0.25),
        "humidity": quantize("humidity", 0, 100, 10),
        **time_of_day_features("hour_start"),
    },
    # Dry air warms and cools faster.
    products=[("humidity", "sin1"), ("humidity", "cos1")],
)


def build_examples(observations: DataFrame) -> DataFrame:
    """Build station-hour examples, keeping those with a temperature for the next hour (``next_temp``)."""
    hourly_df = hourly_means(
        observations,
        closing_temp="avg(temperature_avg) FILTER (WHERE minute(obs_time_local) >= 45)",
        humidity="avg(humidity_avg)",
        wet_share=f"avg(int(precipitation_rate >= {RAIN_RATE_THRESHOLD}))",
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_start")

    def temp_at_offset(offset_hours: int) -> Column:
        gap_seconds = seconds_between(
            "hour_start", F.lead("hour_start", offset_hours).over(station_window)
        )
        return F.when(
            gap_seconds == offset_hours * HOUR,
            F.lead("avg_temp", offset_hours).over(station_window),
        )

    examples = hourly_df.withColumns(
        {"previous_temp": temp_at_offset(-1), "next_temp": temp_at_offset(1)}
    )
    return examples.where("next_temp IS NOT NULL")


def train(examples: DataFrame, cutoff: date) -> LinearModel:
    train_df = examples.where(F.expr("date(hour_start + INTERVAL 1 HOUR)") < cutoff)
    return fit(train_df, FORMULA, "next_temp - avg_temp", logistic=False)


def score(examples: DataFrame, model: LinearModel, start_date: date) -> DataFrame:
    forecast = (F.col("avg_temp") + model.predict()).alias("forecast")
    holdout_df = examples.where(local_date("hour_start") >= start_date)
    return holdout_df.select(*STATION_HOUR, "avg_temp", "next_temp", forecast)
