"""Estimate solar radiation from time of day and other readings, for stations without a sensor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.clock import local_date
from isohyet.models.linear import (
    Formula,
    LinearModel,
    fit,
    quantize,
    time_of_day_features,
)
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.versions import OBSERVATION_KEY

_TIME_FEATURES = time_of_day_features(step_minutes=20)

# Proxies for cloud cover. Each reduces radiation in proportion to solar elevation.
_WEATHER_FEATURES = {
    "raining": "precipitation_rate > 0",
    "humidity": quantize("humidity_avg", 0, 100, 5),
    "pressure": quantize("pressure_max", 952, 1048, 4),
    "gust": quantize("wind_gust_avg", 0, 60, 10),
}

FORMULA = Formula(
    {
        "sun": f"greatest(-{_TIME_FEATURES['cos1']}, 0)",
        "morning": _TIME_FEATURES["sin1"],
        **_WEATHER_FEATURES,
    },
    products=[("sun", feature) for feature in ("sun", "morning", *_WEATHER_FEATURES)],
)


def train(observations: DataFrame, cutoff: date) -> LinearModel:
    training_data = filter_valid_readings(observations, "solar_radiation_high").where(
        local_date() < cutoff
    )
    return fit(training_data, FORMULA, "solar_radiation_high", logistic=False)


def score(observations: DataFrame, model: LinearModel, since: date) -> DataFrame:
    estimate = F.greatest(model.predict(), F.lit(0.0)).alias("estimate")
    scoring_data = filter_valid_readings(observations).where(local_date() >= since)
    return scoring_data.select("id", *OBSERVATION_KEY, "solar_radiation_high", estimate)
