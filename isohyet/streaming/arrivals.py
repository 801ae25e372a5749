"""Streaming ingestion tables: flattened history, latest polled values and deduplicated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from isohyet.operators import payloads
from isohyet.operators.versions import (
    OBSERVATION_KEY,
    max_row_per_group,
    aggregate_latest,
)
from isohyet.schema import HISTORY_FIELDS, OBSERVATION_SCHEMA, TABLE_SCHEMAS
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.streaming.runner import Changes, read_nearby_station_days
from isohyet.workspace import repartition_for_parsing

OBSERVATIONS = Table(
    "observations", f"payload_id bigint, obs_position int, {OBSERVATION_SCHEMA}"
)
BAD_PAYLOADS = Table(
    "bad_payloads",
    f"{TABLE_SCHEMAS['history_payloads']}, reason string",
    key=("payload_id",),
)
SNAPSHOT = Table(
    "snapshot",
    "station_id string, payload_id bigint, obs_time_utc timestamp, latitude double, "
    "longitude double, value double, fetched_at timestamp, obs_position int",
    key=("station_id",),
)
UNIQUE_READINGS = Table(
    "unique_readings",
    "station_id string, obs_time_local timestamp_ntz, id bigint, qc_status int, "
    "temperature_avg double, precipitation_rate double",
    dated_by="obs_time_local",
)
RAIN_SCORES = Table(
    "rain_scores",
    "payload_id bigint, obs_position int, station_id string, obs_time_local timestamp_ntz, "
    "precipitation_rate double, probability double",
)


def history_changes(history_payloads: DataFrame, _store: BatchStore) -> Changes:
    parsed_df = payloads.parse_history(repartition_for_parsing(history_payloads))
    return {
        OBSERVATIONS: payloads.flatten(parsed_df, HISTORY_FIELDS, "payload_id"),
        BAD_PAYLOADS: payloads.rejected(parsed_df),
    }


def snapshot_changes(current_payloads: DataFrame, store: BatchStore) -> Changes:
    """Return snapshot upserts for stations with a newer observation, by event time rather than fetch time."""
    columns = (
        "station_id",
        "obs_time_utc",
        "latitude",
        "longitude",
        "precipitation_total",
    )
    incoming_df = (
        payloads.current_observations(
            repartition_for_parsing(current_payloads), *columns
        )
        .dropna(subset=["station_id", "obs_time_utc"])
        .withColumnRenamed("precipitation_total", "value")
    )
    candidates_df = incoming_df.selectExpr("*", "true AS is_new").unionByName(
        store.read(SNAPSHOT).selectExpr("*", "false AS is_new")
    )
    latest_df = max_row_per_group(
        candidates_df, SNAPSHOT.key, "obs_time_utc", *payloads.ELEMENT_ORDER
    )
    return {SNAPSHOT: latest_df.where("is_new").drop("is_new")}


def unique_reading_changes(observations: DataFrame, store: BatchStore) -> Changes:
    """Deduplicate readings by station and timestamp, excluding keys that are already stored."""
    new_readings = aggregate_latest(
        observations, "qc_status", "temperature_avg", "precipitation_rate"
    )
    if not store.is_empty():
        stored_readings = read_nearby_station_days(store, UNIQUE_READINGS, observations)
        new_readings = new_readings.join(
            stored_readings.hint("merge"), list(OBSERVATION_KEY), "anti"
        )
    return {UNIQUE_READINGS: new_readings}
