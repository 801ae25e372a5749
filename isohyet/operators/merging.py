"""Helpers for upserting fetched payloads into the measurements and stations tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.filters import has_key
from isohyet.operators.ordering import with_row_index
from isohyet.operators.payloads import ELEMENT_ORDER, current_observations
from isohyet.operators.versions import OBSERVATION_KEY, max_row_per_group
from isohyet.schema import OBSERVATION_COLUMNS
from isohyet.workspace import cut_lineage

STATION_DETAILS = ("neighborhood", "country", "latitude", "longitude")


def get_latest_observations(elements: DataFrame) -> DataFrame:
    """Return the latest flattened history element per station and time, dropping null keys."""
    latest = max_row_per_group(
        elements.where(has_key()), OBSERVATION_KEY, *ELEMENT_ORDER
    )
    return latest.selectExpr(*OBSERVATION_COLUMNS)


def build_new_measurements(
    observations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return observations whose key is not in ``measurements``, assigning ids after its maximum id."""
    max_id = measurements.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    existing_keys = measurements.select(*OBSERVATION_KEY).distinct().hint("merge")
    new_observations = cut_lineage(
        observations.join(existing_keys, list(OBSERVATION_KEY), "anti")
    )
    indexed = with_row_index(new_observations, "obs_time_local", "station_id")
    return indexed.selectExpr(f"row_index + {max_id + 1} AS id", *OBSERVATION_COLUMNS)


def deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Keep the first row per non-null station id, ordered by ``STATION_DETAILS`` with nulls last."""
    order_by = ", ".join(f"{name} IS NULL, {name}" for name in STATION_DETAILS)
    min_details = F.expr(
        f"min_by(struct({', '.join(STATION_DETAILS)}), struct({order_by}))"
    )
    by_station = stations.where("station_id IS NOT NULL").groupBy("station_id")
    return by_station.agg(min_details.alias("details")).select(
        "station_id", "details.*"
    )


def get_station_updates(current_payloads: DataFrame) -> DataFrame:
    """Return each station's metadata from its latest report that includes coordinates."""
    reports = current_observations(current_payloads, "station_id", *STATION_DETAILS)
    valid_reports = reports.dropna(subset=["station_id", "latitude", "longitude"])
    latest = max_row_per_group(valid_reports, ["station_id"], *ELEMENT_ORDER)
    return latest.select("station_id", *STATION_DETAILS)


def detect_source_changes(
    source: DataFrame, merged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes to apply to ``merged`` from the current ``source``, which has one row per key.

    New or updated source rows are marked 'kept', unless a payload supplied the same key. In that
    case the payload's values take precedence and the row is marked 'replaced'.
    """
    source_rows = source.select(*keys, F.struct(*source.columns).alias("ours"))
    merged_rows = merged.select(
        *keys, F.struct(*source.columns).alias("theirs"), "action"
    )
    changed = source_rows.join(merged_rows.hint("merge"), list(keys), "left").where(
        "action IS NULL OR action = 'inserted' OR action = 'kept' AND NOT ours <=> theirs"
    )
    return changed.selectExpr(
        "if(action = 'inserted', theirs, ours) AS row",
        "if(action = 'inserted', 'replaced', 'kept') AS action",
    ).select("row.*", "action")


def with_action(
    incoming: DataFrame, merged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Mark incoming rows as 'replaced' if the merged table's source has their key, else 'inserted'."""
    source_keys = merged.where("action != 'inserted'").select(
        *keys, F.lit("replaced").alias("action")
    )
    return incoming.join(source_keys.hint("merge"), list(keys), "left").fillna(
        {"action": "inserted"}
    )
