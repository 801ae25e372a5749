"""Labels, features and quality checks for rain forecasting.

The main labels use row offsets: at the usual five-minute cadence, 2, 4 or 6 rows ahead is 10, 20
or 30 minutes ahead. :func:`label_rain_within_horizons` uses wall-clock time instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.clock import (
    MINUTE,
    calendar_parts,
    local_date,
    timestamp_ntz_literal,
    seconds_between,
    wall_seconds,
)
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import RAIN_RATE_THRESHOLD, is_wet
from isohyet.operators.timeline import as_of_join, with_earlier_max, with_neighbors
from isohyet.operators.versions import OBSERVATION_KEY, top_rows
from isohyet.workspace import cut_lineage

# Maps each forecast horizon in minutes to its row offset.
HORIZONS = {10: 2, 20: 4, 30: 6}

# Minimum and maximum gap between readings, in seconds, accepted as the five-minute cadence.
CADENCE = (240, 300)

TRAINING_READINGS = (
    "qc_status",
    "solar_radiation_high",
    "uv_high",
    "dew_point_avg",
    "temperature_avg",
    "humidity_avg",
    "heat_index_avg",
    "pressure_max",
    "pressure_trend",
    "wind_direction_avg",
    "wind_chill_avg",
    "wind_gust_avg",
    "wind_speed_avg",
    "precipitation_rate",
    "precipitation_total",
)

# Delta features that predict thunderstorms, mapped to their source columns.
TENDENCIES = {
    "temperature_change": "temperature_avg",
    "humidity_change": "humidity_avg",
    "pressure_change": "pressure_max",
    "solar_change": "solar_radiation_high",
}


def steps_to_horizons(steps: Sequence[int]) -> dict[int, int]:
    """Map horizons in minutes to the given row offsets, assuming five minutes per row."""
    if not steps or min(steps) < 1:
        raise ValueError("a label must look at least one row ahead")
    return {5 * rows_ahead: rows_ahead for rows_ahead in steps}


def with_targets(
    observations: DataFrame,
    horizons: Mapping[int, int] = HORIZONS,
    cadence: tuple[int, int] = CADENCE,
    **offset_specs: tuple[str, int],
) -> DataFrame:
    """Add the previous row's time, the cadence flag, and each horizon's target time and rate.

    The columns are ``previous_obs_time_local``, ``is_5_minutes_interval`` (null on a station's
    first row), ``target_time_<minutes>`` and ``target_rate_<minutes>``. ``offset_specs`` defines
    extra lead/lag columns, as in :func:`isohyet.operators.timeline.with_neighbors`.
    """
    for minutes, rows_ahead in horizons.items():
        offset_specs[f"target_time_{minutes}"] = ("obs_time_local", rows_ahead)
        offset_specs[f"target_rate_{minutes}"] = ("precipitation_rate", rows_ahead)
    df = with_neighbors(
        observations, previous_obs_time_local=("obs_time_local", -1), **offset_specs
    )
    gap = seconds_between("previous_obs_time_local", "obs_time_local")
    return df.withColumn("is_5_minutes_interval", gap.between(*cadence))


def label_columns(
    horizons: Mapping[int, int] = HORIZONS, threshold: float = RAIN_RATE_THRESHOLD
) -> list[Column]:
    """Build the ``rain_in_<minutes>_minutes`` columns for the output of :func:`with_targets`.

    A label is 1 if the target is wet, but -1 (doubtful) if this row was off the cadence. It is 0
    otherwise, including on a station's first row and where the target or its rate is missing.
    """
    wet_label = F.expr(
        "CASE is_5_minutes_interval WHEN true THEN 1 WHEN false THEN -1 ELSE 0 END"
    )
    return [
        F.when(is_wet(f"target_rate_{minutes}", threshold), wet_label)
        .otherwise(0)
        .alias(f"rain_in_{minutes}_minutes")
        for minutes in horizons
    ]


def build_training_set(
    observations: DataFrame,
    horizons: Mapping[int, int] = HORIZONS,
    threshold: float = RAIN_RATE_THRESHOLD,
) -> DataFrame:
    """Return every observation with its calendar fields, readings, cadence flag and labels."""
    df = with_targets(
        observations.select("id", *OBSERVATION_KEY, *TRAINING_READINGS), horizons
    )
    return df.select(
        "id",
        *OBSERVATION_KEY,
        *alias_columns(**calendar_parts()),
        *TRAINING_READINGS,
        "previous_obs_time_local",
        "is_5_minutes_interval",
        *label_columns(horizons, threshold),
    )


def filter_day_with_context(
    observations: DataFrame, day: date, ahead: int = max(HORIZONS.values())
) -> DataFrame:
    """Keep the rows for ``day``, plus each station's last row before it and first ``ahead`` rows after.

    The day's labels depend only on these rows. From other dates, only the context rows are shuffled.
    """
    order_by = ("obs_time_local", "id")
    is_before = F.col("obs_time_local") < timestamp_ntz_literal(day.isoformat())
    is_after = F.col("obs_time_local") >= timestamp_ntz_literal(
        (day + timedelta(days=1)).isoformat()
    )
    preceding = top_rows(
        observations.where(is_before), ["station_id"], 1, *map(F.desc, order_by)
    )
    following = top_rows(observations.where(is_after), ["station_id"], ahead, *order_by)
    context = _select_rain_rates(preceding.union(following))
    return cut_lineage(
        observations.where(~is_before & ~is_after).unionByName(
            context, allowMissingColumns=True
        )
    )


def audit_positive_labels(
    observations: DataFrame, day: date, minutes: int = 10
) -> DataFrame:
    """Return the rows labelled 1 on ``day``, with the target reading behind each label."""
    ahead = HORIZONS[minutes]
    day_with_context = filter_day_with_context(
        _select_rain_rates(observations), day, ahead
    )
    df = with_targets(day_with_context, {minutes: ahead}).withColumnsRenamed(
        {
            f"target_time_{minutes}": "target_time",
            f"target_rate_{minutes}": "target_rate",
        }
    )
    positives = df.where(F.col("is_5_minutes_interval") & is_wet("target_rate"))
    return positives.where(local_date() == day).select(
        "id",
        *OBSERVATION_KEY,
        "previous_obs_time_local",
        "precipitation_rate",
        "target_time",
        "target_rate",
    )


def explode_horizons(df: DataFrame) -> DataFrame:
    """Unpivot the target times and rates from :func:`with_targets` to one row per ``horizon_minutes``."""
    stack_args = ", ".join(f"{m}, target_time_{m}, target_rate_{m}" for m in HORIZONS)
    return df.selectExpr(
        "*",
        f"stack({len(HORIZONS)}, {stack_args}) AS (horizon_minutes, target_time, target_rate)",
    )


def label_quality(observations: DataFrame, tolerance: int = MINUTE) -> DataFrame:
    """Count label classes and missing or off-horizon targets per station and horizon."""
    positive_count = F.count_if(is_wet("target_rate") & F.col("is_5_minutes_interval"))
    doubtful_count = F.count_if(is_wet("target_rate") & ~F.col("is_5_minutes_interval"))
    timing_error = (
        seconds_between("obs_time_local", "target_time")
        - F.col("horizon_minutes") * MINUTE
    )
    horizon_rows = explode_horizons(with_targets(_select_rain_rates(observations)))
    return horizon_rows.groupBy("station_id", "horizon_minutes").agg(
        *alias_columns(
            positives=positive_count,
            doubtful=doubtful_count,
            negatives=F.count("*") - positive_count - doubtful_count,
            no_target="count_if(target_time IS NULL)",
            off_horizon=F.count_if(F.abs(timing_error) > tolerance),
        )
    )


def persistence_skill(observations: DataFrame) -> DataFrame:
    """Score the persistence (no-change) rain forecast per station and horizon."""
    predicted_wet = is_wet()
    actual_wet = is_wet("target_rate")
    return (
        explode_horizons(
            with_targets(_select_rain_rates(observations)).where(
                "is_5_minutes_interval"
            )
        )
        .where("precipitation_rate IS NOT NULL AND target_rate IS NOT NULL")
        .groupBy("station_id", "horizon_minutes")
        .agg(
            *alias_columns(
                hits=F.count_if(predicted_wet & actual_wet),
                misses=F.count_if(~predicted_wet & actual_wet),
                false_alarms=F.count_if(predicted_wet & ~actual_wet),
                correct_negatives=F.count_if(~predicted_wet & ~actual_wet),
            )
        )
        .withColumn(
            "threat_score", F.expr("try_divide(hits, hits + misses + false_alarms)")
        )
    )


def label_rain_within_horizons(observations: DataFrame) -> DataFrame:
    """Label whether it rains within 10, 20 and 30 minutes; null if no rate is reported in that time."""
    obs_seconds = wall_seconds()
    # Negating time turns a max over preceding rows into a lookup of the next matching timestamp.
    df = with_earlier_max(
        _select_rain_rates(observations),
        -obs_seconds,
        next_rated=F.when(F.col("precipitation_rate").isNotNull(), -obs_seconds),
        next_wet=F.when(is_wet(), -obs_seconds),
    )
    seconds_to_reading, seconds_to_rain = (
        -F.col(name) - obs_seconds for name in ("next_rated", "next_wet")
    )
    labels = (
        F.when(seconds_to_rain <= minutes * MINUTE, 1)
        .when(seconds_to_reading <= minutes * MINUTE, 0)
        .alias(f"rain_within_{minutes}_minutes")
        for minutes in HORIZONS
    )
    return df.select("id", *OBSERVATION_KEY, *labels)


def tendencies(
    observations: DataFrame, min_age: int = 30 * MINUTE, max_age: int = 40 * MINUTE
) -> DataFrame:
    """Compute deltas against the station's latest row ``min_age`` to ``max_age`` seconds earlier."""
    readings = observations.select("id", *OBSERVATION_KEY, *TENDENCIES.values())
    deltas = {
        name: f"{reading} - match.{reading}" for name, reading in TENDENCIES.items()
    }
    return as_of_join(readings, readings, min_age, max_age).select(
        "id", *OBSERVATION_KEY, *alias_columns(baseline_id="match.id", **deltas)
    )


def _select_rain_rates(observations: DataFrame) -> DataFrame:
    return observations.select("id", *OBSERVATION_KEY, "precipitation_rate")
