"""Station reporting coverage: freshness, outages, online sessions, completeness and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import (
    DAY,
    MINUTE,
    from_wall_seconds,
    seconds_between,
    wall_seconds,
)
from isohyet.functions.columns import alias_columns
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.grouping import by_station_day
from isohyet.operators.spans import merge_spans, build_partial_spans, with_day_overlap
from isohyet.operators.versions import latest_readings
from isohyet.workspace import cut_lineage

SLOT_SECONDS = 5 * MINUTE
SLOTS_PER_DAY = DAY // SLOT_SECONDS

# Maximum gap within an online session, in seconds. A gap of 15 minutes or more starts a new session.
SESSION_GAP = 15 * MINUTE - 1


def latest_dates(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each reporting or registered station's latest observation time and lag behind the network."""
    station_records = observations.selectExpr(
        "station_id", "obs_time_local", "false AS listed"
    ).union(
        stations.where("station_id IS NOT NULL").selectExpr(
            "station_id", "NULL", "true"
        )
    )
    station_latest = cut_lineage(
        station_records.groupBy("station_id").agg(
            *alias_columns(
                latest_time="max(obs_time_local)", registered="bool_or(listed)"
            )
        )
    )
    network_latest = station_latest.agg(F.to_date(F.max("latest_time"))).scalar()
    latest_date = F.to_date("latest_time")
    return station_latest.select(
        "station_id",
        "latest_time",
        *alias_columns(
            latest_date=latest_date, days_behind=F.datediff(network_latest, latest_date)
        ),
        "registered",
    )


def find_outages(observations: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds between a station's consecutive observations."""
    next_start = F.lead("start_time").over(
        Window.partitionBy("station_id").orderBy("start_time")
    )
    return (
        build_partial_spans(observations, max_gap)
        .select(
            "station_id", *alias_columns(last_seen="end_time", next_seen=next_start)
        )
        .withColumn("gap_seconds", seconds_between("last_seen", "next_seen"))
        .where(F.col("gap_seconds") > max_gap)
        .withColumn(
            "missed_days", F.expr("greatest(datediff(next_seen, last_seen) - 1, 0)")
        )
    )


def build_partial_sessions(observations: DataFrame) -> DataFrame:
    """Pre-aggregate observations into partial online sessions for :func:`merge_sessions`."""
    return build_partial_spans(
        observations,
        SESSION_GAP,
        readings="count(*)",
        qc_passed="count_if(qc_status = 1)",
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial and existing sessions, which may overlap, into complete online sessions."""
    return merge_spans(
        partial_sessions,
        SESSION_GAP,
        readings="sum(readings)",
        qc_passed="sum(qc_passed)",
    )


def daily_completeness(observations: DataFrame) -> DataFrame:
    """Return the fraction of five-minute slots filled per station-day, including days with no readings."""
    # Track each day's slots in a bitmap of 64-bit words to avoid a distinct aggregation.
    slots_filled_sql = " + ".join(
        f"bit_count(bit_or(if(slot DIV 64 = {word}, shiftleft(1L, int(slot % 64)), 0L)))"
        for word in range(SLOTS_PER_DAY // 64 + 1)
    )
    aggregations = {
        "readings": "count(*)",
        "qc_passed": "count_if(qc_status = 1)",
        "slots_filled": slots_filled_sql,
    }
    with_slots = observations.withColumn(
        "slot", F.floor(F.pmod(wall_seconds(), F.lit(DAY)) / SLOT_SECONDS)
    )
    station_days = by_station_day(with_slots).agg(*alias_columns(**aggregations))

    next_date = F.lead("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        station_days.withColumn(
            "silent_days", F.coalesce(F.datediff(next_date, "obs_date") - 1, F.lit(0))
        )
        .withColumn("later", F.expr("explode(sequence(0, silent_days))"))
        .selectExpr(
            "station_id",
            "date_add(obs_date, later) AS obs_date",
            *(f"if(later = 0, {name}, 0L) AS {name}" for name in aggregations),
        )
        .withColumn("completeness", F.col("slots_filled") / SLOTS_PER_DAY)
    )


def resample_temperatures(
    observations: DataFrame, step: int = SLOT_SECONDS, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Resample valid temperatures to multiples of ``step`` seconds in local time.

    Values are linearly interpolated between readings at most ``max_gap`` seconds apart. Longer gaps
    are not filled.
    """
    readings = latest_readings(filter_valid_readings(observations), "temperature_avg")
    readings = with_day_overlap(readings, after=max_gap).withColumn(
        "second", wall_seconds()
    )
    day_window = Window.partitionBy("station_id", "_day").orderBy("second")
    segments = readings.select(
        "*",
        *alias_columns(
            gap=F.lead("second").over(day_window) - F.col("second"),
            rise=F.lead("temperature_avg").over(day_window) - F.col("temperature_avg"),
        ),
    )
    # Each reading covers the grid times from its own timestamp (inclusive) to the next (exclusive).
    grid_bounds = alias_columns(
        first_tick=f"ceil(second / {step}) * {step}",
        last_second=f"second + if(gap <= {max_gap}, gap - 1, 0)",
    )
    return (
        segments.select("*", *grid_bounds)
        .where("_own AND first_tick <= last_second")
        .withColumn(
            "tick", F.expr(f"explode(sequence(first_tick, last_second, {step}))")
        )
        .select(
            "station_id",
            *alias_columns(
                grid_time=from_wall_seconds("tick"),
                temperature="temperature_avg + if(tick > second, rise * (tick - second) / gap, 0)",
                interpolated="tick > second",
            ),
        )
    )
