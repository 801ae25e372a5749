"""Split station time series into activity sessions and runs of constant values (gaps and islands).

Rows are pre-aggregated to a few per time bucket before any per-station window is applied, so window
partition size depends on the time range rather than on how often the station reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import (
    DAY,
    local_date,
    period_index,
    overlapping_periods,
    seconds_between,
    wall_seconds,
)
from isohyet.functions.columns import alias_columns
from isohyet.workspace import cut_lineage


def build_partial_spans(
    observations: DataFrame, max_gap: int, **aggregations: Column | str
) -> DataFrame:
    """Pre-aggregate rows into spans (``start_time`` to ``end_time``) with no gap above ``max_gap``.

    Each span comes from one time bucket of ``max_gap`` seconds, so it cannot contain a longer gap.
    """
    buckets = observations.groupBy(
        "station_id", period_index(max(max_gap, 1)).alias("_period")
    )
    bounds = alias_columns(
        start_time="min(obs_time_local)", end_time="max(obs_time_local)"
    )
    return buckets.agg(*bounds, *alias_columns(**aggregations)).drop("_period")


def with_session_number(spans: DataFrame, max_gap: int) -> DataFrame:
    """Add a session number (``spell``) shared by a station's spans that overlap or lie within ``max_gap`` seconds."""
    station_window = Window.partitionBy("station_id").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", seconds_between(max_previous_end, "start_time") > max_gap
    )
    return flagged.withColumn("spell", F.count_if("_opens").over(station_window)).drop(
        "_opens"
    )


def merge_spans(
    spans: DataFrame, max_gap: int, **aggregations: Column | str
) -> DataFrame:
    """Merge a station's spans that are at most ``max_gap`` seconds apart."""
    sessions = with_session_number(spans, max_gap).groupBy("station_id", "spell")
    bounds = alias_columns(start_time="min(start_time)", end_time="max(end_time)")
    return sessions.agg(*bounds, *alias_columns(**aggregations)).drop("spell")


def with_day_overlap(df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Assign rows to ``_day`` window partitions padded by ``before`` and ``after`` seconds.

    Rows in the overlap are duplicated into the adjacent day with ``_own`` set to false.
    """
    days = overlapping_periods(wall_seconds() - after, wall_seconds() + before, DAY)
    exploded = df.withColumn("_day", F.explode(days))
    return exploded.withColumn("_own", F.col("_day") == period_index(DAY))


def find_constant_runs(
    readings: DataFrame,
    value_cols: Sequence[str],
    *,
    max_gap: int | None = None,
    min_seconds: int = 0,
    **count_conditions: Column,
) -> DataFrame:
    """Find runs of consecutive rows with equal ``value_cols``. Timestamps must be unique per station.

    A gap above ``max_gap`` seconds also ends a run, and runs shorter than ``min_seconds`` are dropped.
    Each run has a 1-based ``run`` number, the values, ``start_time``, ``end_time``, the next run's start
    as ``next_time``, ``readings``, and a count of matching rows for each of ``count_conditions``.
    """
    day_key = ["station_id", "_day"]
    value_struct = F.struct(*value_cols)

    def continues_run(window: Window, previous_time_col: str, time_col: str) -> Column:
        is_unchanged = F.lag(value_struct).over(window).eqNullSafe(value_struct)
        if max_gap is None:
            return is_unchanged
        return is_unchanged & (
            seconds_between(F.lag(previous_time_col).over(window), time_col) <= max_gap
        )

    # First find partial runs within each day, numbered from 1.
    day_window = Window.partitionBy(*day_key).orderBy("obs_time_local")
    boundary_cols = alias_columns(
        _opens=~continues_run(day_window, "obs_time_local", "obs_time_local"),
        next_time=F.lead("obs_time_local").over(day_window),
    )
    partial_runs = (
        readings.withColumn("_day", local_date())
        .select("*", *boundary_cols)
        .withColumn("_piece", F.count_if("_opens").over(day_window))
        .groupBy(*day_key, "_piece", *value_cols)
        .agg(
            *alias_columns(
                start_time="min(obs_time_local)",
                end_time="max(obs_time_local)",
                next_time="max_by(next_time, obs_time_local)",
                readings="count(*)",
                **{
                    name: F.count_if(condition)
                    for name, condition in count_conditions.items()
                },
            )
        )
    )
    at_day_boundary = F.expr("_piece = 1 OR next_time IS NULL")
    meets_min_duration = seconds_between("start_time", "end_time") >= min_seconds
    partial_runs = cut_lineage(partial_runs.where(at_day_boundary | meets_min_duration))

    # Only a day's first and last partial runs can merge across days, and they determine the run numbering.
    station_window = Window.partitionBy("station_id").orderBy("start_time")
    new_run_count = F.when(F.col("_piece") > 1, F.col("_piece") - 1).otherwise(
        (~continues_run(station_window, "end_time", "start_time")).cast("int")
    )
    run_offsets = (
        partial_runs.where(at_day_boundary)
        .withColumn("_opened", new_run_count)
        .withColumn("_runs_before", F.sum("_opened").over(station_window) - 1)
        .where("_piece = 1")
        .select(
            *day_key,
            "_runs_before",
            F.lead("start_time").over(station_window).alias("_resumes"),
        )
    )
    return (
        partial_runs.join(run_offsets, day_key)
        .groupBy("station_id", *alias_columns(run="_runs_before + _piece"), *value_cols)
        .agg(
            *alias_columns(
                start_time="min(start_time)",
                end_time="max(end_time)",
                next_time="max_by(coalesce(next_time, _resumes), start_time)",
                **{name: f"sum({name})" for name in ("readings", *count_conditions)},
            )
        )
        .where(meets_min_duration)
    )
