"""Incremental sessions, alerts and confirmations, which late-arriving data can update, merge or delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.clock import seconds_between
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import is_wet
from isohyet.operators import alerts, coverage
from isohyet.operators.filters import has_key
from isohyet.operators.payloads import current_observations
from isohyet.operators.versions import OBSERVATION_KEY
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.streaming.runner import (
    Changes,
    in_time_range,
    read_nearby_station_days,
    time_range,
)
from isohyet.workspace import cut_lineage, get_shuffle_partitions

SESSIONS = Table(
    "sessions",
    "station_id string, start_time timestamp_ntz, end_time timestamp_ntz, readings bigint, "
    "qc_passed bigint",
    key=("station_id", "start_time"),
)
ALERTS = Table(
    "alerts",
    "station_id string, alert_time timestamp_ntz, id bigint, precipitation_rate double, "
    "suppressed bigint",
    key=("station_id", "alert_time"),
)
WET_INSTANTS = Table(
    "wet_instants",
    "station_id string, obs_time_local timestamp_ntz, id bigint, precipitation_rate double, "
    "rows bigint",
)
REPORTS = Table(
    "reports",
    "payload_id bigint, obs_position int, station_id string, obs_time_local timestamp_ntz, "
    "reported_rate double, matches bigint, confirmed boolean",
    key=("payload_id", "obs_position", *OBSERVATION_KEY),
    dated_by="obs_time_local",
)
RATED_INSTANTS = Table(
    "rated_instants",
    "station_id string, obs_time_local timestamp_ntz, rows bigint, wet boolean",
    dated_by="obs_time_local",
)


def session_changes(observations: DataFrame, store: BatchStore) -> Changes:
    """Sessionize the batch and merge it with any stored sessions it extends or bridges."""
    partial_sessions = coverage.build_partial_sessions(observations)
    if store.is_empty():
        return {SESSIONS: coverage.merge_sessions(partial_sessions)}
    gap_seconds = F.greatest(
        seconds_between("end_time", "first"), seconds_between("last", "start_time")
    )
    min_time, max_time = time_range(observations, margin=coverage.SESSION_GAP)
    nearby_sessions = cut_lineage(
        store.read(SESSIONS, F.col("start_time") <= max_time)
        .where(F.col("end_time") >= min_time)
        .join(_get_station_time_ranges(observations), "station_id")
        .where(gap_seconds <= coverage.SESSION_GAP)
        .drop("first", "last")
    )
    merged_sessions = cut_lineage(
        coverage.merge_sessions(partial_sessions.unionByName(nearby_sessions))
    )
    return {SESSIONS: SESSIONS.replacing(nearby_sessions, merged_sessions)}


def alert_changes(observations: DataFrame, store: BatchStore) -> Changes:
    """Recompute each station's alerts, starting from the last one its new wet readings can't invalidate."""
    new_readings = cut_lineage(alerts.aggregate_wet_readings(observations))
    if store.is_empty():
        return {
            ALERTS: alerts.throttle_alerts(new_readings),
            WET_INSTANTS: new_readings,
        }

    # Alerts more than one cooldown period before the earliest new reading can't suppress any new readings.
    min_time, _ = time_range(new_readings, margin=alerts.COOLDOWN_SECONDS)
    stored_alerts = store.read(ALERTS, F.col("alert_time") >= min_time)
    replay_ranges = cut_lineage(
        _get_station_time_ranges(new_readings)
        .join(stored_alerts, "station_id", "left")
        .groupBy("station_id")
        .agg(
            *alias_columns(
                restart="coalesce(max(alert_time) FILTER (WHERE alert_time < first), min(first))",
                last_alert="max(alert_time)",
            )
        )
    )
    # Every stored wet reading falls within some alert's cooldown period, which bounds the scan.
    time_bounds = replay_ranges.selectExpr(
        "explode(array(restart, last_alert)) AS obs_time_local"
    )
    stored_readings = (
        store.read(
            WET_INSTANTS, in_time_range(time_bounds, margin=alerts.COOLDOWN_SECONDS)
        )
        .join(replay_ranges, "station_id")
        .where("obs_time_local >= restart")
        .select(*new_readings.columns)
    )
    stale_alerts = stored_alerts.join(replay_ranges, "station_id").where(
        "alert_time >= restart"
    )
    recomputed_alerts = cut_lineage(
        alerts.throttle_alerts(new_readings.union(stored_readings))
    )
    return {
        ALERTS: ALERTS.replacing(stale_alerts, recomputed_alerts),
        WET_INSTANTS: new_readings,
    }


def confirmation_changes(
    polls_and_observations: DataFrame, store: BatchStore
) -> Changes:
    """Match new rain reports against measurements, and re-evaluate stored reports near new measurements."""
    polls = polls_and_observations.where("payload_id IS NOT NULL")
    reports = _extract_rain_reports(
        polls.repartition(get_shuffle_partitions(store.spark), "payload_id")
    )
    new_readings = cut_lineage(alerts.aggregate_rain_readings(polls_and_observations))
    if store.is_empty():
        return {
            REPORTS: alerts.match_rain_reports(cut_lineage(reports), new_readings),
            RATED_INSTANTS: new_readings,
        }

    margin = alerts.CONFIRMATION_SECONDS
    affected_reports = read_nearby_station_days(store, REPORTS, new_readings, margin)
    reports = cut_lineage(reports.union(affected_reports.select(*reports.columns)))
    rain_readings = new_readings.unionByName(
        read_nearby_station_days(store, RATED_INSTANTS, reports, margin)
    )
    return {
        REPORTS: alerts.match_rain_reports(reports, rain_readings),
        RATED_INSTANTS: new_readings,
    }


def _extract_rain_reports(current_payloads: DataFrame) -> DataFrame:
    """Return the polled observations that report rain."""
    polls = current_observations(
        current_payloads, *OBSERVATION_KEY, "precipitation_rate"
    )
    return polls.where(has_key() & is_wet()).selectExpr(
        "payload_id",
        "obs_position",
        *OBSERVATION_KEY,
        "precipitation_rate AS reported_rate",
    )


def _get_station_time_ranges(df: DataFrame) -> DataFrame:
    bound_exprs = alias_columns(first="min(obs_time_local)", last="max(obs_time_local)")
    return df.groupBy("station_id").agg(*bound_exprs)
