"""Model of the provider's quality check (QC), used to score rows the provider did not check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from isohyet.functions.clock import local_date
from isohyet.functions.columns import alias_columns
from isohyet.models.linear import Formula, LinearModel, fit, quantize
from isohyet.operators.timeline import with_neighbors
from isohyet.operators.validation import PHYSICAL_RULES, broken
from isohyet.operators.versions import OBSERVATION_KEY

_SENSOR_COLUMNS = ("temperature_avg", "humidity_avg")
_NEIGHBOR_OFFSETS = {
    "before": -1,
    "after": 1,
    "well_before": -6,
    "well_after": 6,
    "long_before": -18,
}


def _unchanged_readings_sql(*neighbors: str) -> str:
    return " AND ".join(
        f"{name} = {name}_{neighbor}"
        for name in _SENSOR_COLUMNS
        for neighbor in neighbors
    )


_TEMPERATURE_DELTAS_SQL = ", ".join(
    f"abs(temperature_avg - temperature_avg_{side})" for side in ("before", "after")
)

FORMULA = Formula(
    {
        "impossible": "impossible",
        "spike": quantize(f"least({_TEMPERATURE_DELTAS_SQL})", 2, 6, 1),
        "steady": _unchanged_readings_sql("before", "after"),
        "stuck": _unchanged_readings_sql(
            "well_before", "before", "after", "well_after"
        ),
        "long_stuck": _unchanged_readings_sql("long_before", "well_before", "before"),
        "humidity": quantize("humidity_avg", 0, 100, 5),
        # Piecewise-linear terms let the model flag both high and low temperature extremes.
        **{
            f"temperature_from_{low}": quantize("temperature_avg", low, low + 5, 1)
            for low in range(10, 45, 5)
        },
    }
)


def examples(observations: DataFrame) -> DataFrame:
    """Return each row with its lag and lead readings and a flag for physical rule violations."""
    violation_sql = f"({' OR '.join(map(broken, PHYSICAL_RULES))}) IS TRUE"
    flagged = observations.select(
        "id",
        *OBSERVATION_KEY,
        "qc_status",
        *_SENSOR_COLUMNS,
        *alias_columns(impossible=violation_sql),
    )
    return with_neighbors(
        flagged,
        **{
            f"{name}_{neighbor}": (name, offset)
            for name in _SENSOR_COLUMNS
            for neighbor, offset in _NEIGHBOR_OFFSETS.items()
        },
    )


def train(features: DataFrame, cutoff: date) -> LinearModel:
    training_data = features.where("qc_status IN (0, 1)").where(local_date() < cutoff)
    return fit(training_data, FORMULA, "qc_status = 0", logistic=True)


def score(features: DataFrame, model: LinearModel, since: date) -> DataFrame:
    probability = model.predict().alias("failure_probability")
    return features.where(local_date() >= since).select(
        "id", *OBSERVATION_KEY, "qc_status", probability
    )
