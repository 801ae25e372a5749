"""Data quality checks for station sensors, clocks and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import HOUR, MINUTE, seconds_between, wall_seconds
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import qc_passed
from isohyet.operators.grouping import STATION_DAY, by_station_day
from isohyet.operators.spans import find_constant_runs, with_day_overlap
from isohyet.operators.timeline import as_of_join
from isohyet.operators.versions import OBSERVATION_KEY, latest_readings


def find_stuck_runs(
    observations: DataFrame, min_seconds: int = 2 * HOUR, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Find runs of at least ``min_seconds`` in which neither temperature nor humidity changed."""
    value_cols = ("temperature_avg", "humidity_avg")
    readings = latest_readings(observations, *value_cols, keep=["qc_status"])
    runs = find_constant_runs(
        readings,
        value_cols,
        max_gap=max_gap,
        min_seconds=min_seconds,
        qc_passed=qc_passed(),
    )
    return runs.select(
        "station_id", "start_time", "end_time", *value_cols, "readings", "qc_passed"
    )


def location_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station locations; the current version has a null ``valid_to``."""
    position_cols = ("latitude", "longitude")
    return find_constant_runs(
        latest_readings(observations, *position_cols), position_cols
    ).selectExpr(
        "station_id",
        "int(run) AS version",
        *position_cols,
        "start_time AS valid_from",
        "next_time AS valid_to",
        "readings",
    )


def temperature_spikes(
    observations: DataFrame,
    threshold: float = 5,
    half_window: int = 3,
    max_span: int = HOUR,
) -> DataFrame:
    """Find readings that differ from their centered rolling median by more than ``threshold``.

    Only full frames (``half_window`` rows on each side) spanning at most ``max_span`` seconds are checked.
    """
    readings = latest_readings(observations, "temperature_avg", keep=["qc_status"])
    day_window = Window.partitionBy("station_id", "_day").orderBy("obs_time_local")
    frame_cols = {
        f"around_{half_window + offset}": F.lead("temperature_avg", offset).over(
            day_window
        )
        for offset in range(-half_window, half_window + 1)
    }
    start, end = (
        F.lead("obs_time_local", offset).over(day_window)
        for offset in (-half_window, half_window)
    )
    windowed = with_day_overlap(readings, max_span, max_span).select(
        "*", *alias_columns(span=seconds_between(start, end), **frame_cols)
    )
    # Most frames vary too little to contain a spike, so filter them out before sorting.
    may_have_spike = F.greatest(*frame_cols) - F.least(*frame_cols) > threshold - 0.01
    return (
        windowed.where(F.col("_own") & (F.col("span") <= max_span) & may_have_spike)
        .withColumn("local_median", F.sort_array(F.array(*frame_cols))[half_window])
        .where(F.expr("round(abs(temperature_avg - local_median), 2)") > threshold)
        .select("id", *OBSERVATION_KEY, "qc_status", "temperature_avg", "local_median")
    )


def find_clock_offset_anomalies(observations: DataFrame) -> DataFrame:
    """Find days on which a station's UTC offset differed from its most frequent offset."""
    offset = (wall_seconds() - F.unix_seconds("obs_time_utc")).alias("offset_seconds")
    daily_offsets = by_station_day(
        observations.where("obs_time_utc IS NOT NULL"), offset
    ).agg(F.count("*").alias("readings"))
    modal_offsets = (
        daily_offsets.groupBy("station_id", "offset_seconds")
        .agg(F.sum("readings").alias("total"))
        .groupBy("station_id")
        .agg(
            *alias_columns(
                usual_offset_seconds="min_by(offset_seconds, struct(-total, offset_seconds))"
            )
        )
    )
    return (
        daily_offsets.join(modal_offsets, "station_id")
        .where("offset_seconds IS DISTINCT FROM usual_offset_seconds")
        .select(*STATION_DAY, "offset_seconds", "usual_offset_seconds", "readings")
    )


def check_snapshots(
    snapshots: DataFrame, observations: DataFrame, max_age: int = 10 * MINUTE
) -> DataFrame:
    """As-of join each polled rain total to the station's latest stored total, up to ``max_age`` seconds old."""
    stored = observations.where("precipitation_total IS NOT NULL")
    polls = snapshots.selectExpr(
        "payload_id AS id", "obs_position", *OBSERVATION_KEY, "precipitation_total"
    )
    matched = as_of_join(
        polls, stored.select("id", *OBSERVATION_KEY, "precipitation_total"), 0, max_age
    )
    return matched.select(
        F.col("id").alias("payload_id"),
        "obs_position",
        *OBSERVATION_KEY,
        *alias_columns(
            snapshot_total="precipitation_total",
            measurement_id="match.id",
            stored_total="match.precipitation_total",
            age_seconds=seconds_between("match.obs_time_local", "obs_time_local"),
        ),
    )
