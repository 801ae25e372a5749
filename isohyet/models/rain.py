"""Nowcast the probability of rain at a station over the next half hour."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.clock import local_date
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import RAIN_RATE_THRESHOLD, is_wet
from isohyet.models.linear import (
    Formula,
    LinearModel,
    fit,
    log_rain_intensity,
    quantize,
    time_of_day_features,
)
from isohyet.operators.labels import HORIZONS, with_targets
from isohyet.operators.payloads import current_observations
from isohyet.operators.versions import OBSERVATION_KEY

# Maps each live poll column used by the models to its equivalent measurement column.
POLL_COLUMN_MAPPING = {
    "precipitation_rate": "precipitation_rate",
    "humidity": "humidity_avg",
    "wind_gust": "wind_gust_avg",
    "solar_radiation": "solar_radiation_high",
}

# Features derived from a single observation.
CURRENT_FORMULA = Formula(
    {
        "wet": f"precipitation_rate >= {RAIN_RATE_THRESHOLD}",
        "rain": log_rain_intensity("precipitation_rate"),
        "humidity": quantize("humidity", 0, 100, 10),
        "gust": quantize("wind_gust", 0, 60, 10),
        "sunshine": quantize("solar_radiation", 0, 1200, 200),
        **time_of_day_features(),
    }
)

# Current features plus lag features from the observation three rows earlier.
LAGGED_FORMULA = Formula(
    {
        **CURRENT_FORMULA.inputs,
        "wet_before": f"earlier_rate >= {RAIN_RATE_THRESHOLD}",
        "humidity_rise": quantize("humidity - earlier_humidity", -9, 9, 3),
    }
)


def build_nowcast_examples(observations: DataFrame) -> DataFrame:
    """Return rows on the five-minute cadence with their targets and ``LAGGED_FORMULA`` inputs."""
    lag_columns = {
        "earlier_rate": ("precipitation_rate", -3),
        "earlier_humidity": ("humidity", -3),
    }
    return with_targets(_to_poll_schema(observations), **lag_columns).where(
        "is_5_minutes_interval"
    )


def train(
    targeted: DataFrame, formula: Formula, minutes: int, cutoff: date
) -> LinearModel:
    """Train a model for one horizon on rows whose target was observed before ``cutoff``."""
    target_column = f"target_rate_{minutes}"
    training_data = targeted.where(
        F.col(target_column).isNotNull()
        & (local_date(f"target_time_{minutes}") < cutoff)
    )
    return fit(
        training_data,
        formula,
        f"{target_column} >= {RAIN_RATE_THRESHOLD}",
        logistic=True,
    )


def score_examples(
    examples: DataFrame, models: Mapping[int, LinearModel], since: date
) -> DataFrame:
    """Return the label and probability per labeled example and horizon, from ``since`` onward."""
    horizons = (
        F.struct(
            *alias_columns(
                horizon_minutes=F.lit(minutes),
                label=is_wet(f"target_rate_{minutes}").cast("int"),
                probability=model.predict(),
            )
        )
        for minutes, model in models.items()
    )
    return (
        examples.where(local_date() >= since)
        .withColumn("horizons", F.array(*horizons))
        .select("id", *OBSERVATION_KEY, F.inline_outer("horizons"))
        .where("label IS NOT NULL")
        .select("id", "horizon_minutes", *OBSERVATION_KEY, "label", "probability")
    )


def train_for_polls(
    observations: DataFrame, cutoff: date, minutes: int = 10
) -> LinearModel:
    """Train a model without lag features, so each poll can be scored independently."""
    targeted = with_targets(_to_poll_schema(observations), {minutes: HORIZONS[minutes]})
    return train(targeted, CURRENT_FORMULA, minutes, cutoff)


def score_polls(
    current_payloads: DataFrame, model: LinearModel, since: date
) -> DataFrame:
    """Predict the probability of rain after each polled observation from ``since`` onward."""
    polls = current_observations(
        current_payloads, *OBSERVATION_KEY, *POLL_COLUMN_MAPPING
    )
    return polls.where(
        F.col("station_id").isNotNull() & (local_date() >= since)
    ).select(
        "payload_id",
        "obs_position",
        *OBSERVATION_KEY,
        "precipitation_rate",
        model.predict().alias("probability"),
    )


def _to_poll_schema(observations: DataFrame) -> DataFrame:
    return observations.select(
        "id", *OBSERVATION_KEY, *alias_columns(**POLL_COLUMN_MAPPING)
    )
