"""Incremental rain forecast labels, recomputed when a late-arriving row falls between stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.operators.grouping import STATION_DAY, by_station_day
from isohyet.operators.labels import HORIZONS, label_columns, with_targets
from isohyet.operators.versions import OBSERVATION_KEY
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.streaming.runner import Changes, read_station_days
from isohyet.workspace import cut_lineage

LABELS = Table(
    "labels",
    "id bigint, station_id string, obs_time_local timestamp_ntz, precipitation_rate double, "
    "is_5_minutes_interval boolean, "
    + ", ".join(f"rain_in_{minutes}_minutes int" for minutes in HORIZONS),
    key=("id", *OBSERVATION_KEY),
    dated_by="obs_time_local",
)
# Row counts per batch and station-day, used to locate neighboring rows across outages of any length.
DAILY_ROW_COUNTS = Table("day_sizes", "station_id string, obs_date date, rows bigint")

_INPUT_COLUMNS = ("id", *OBSERVATION_KEY, "precipitation_rate")

# Relative offsets of the rows that a row's labels depend on.
_DEPENDENCY_OFFSETS = range(-1, max(HORIZONS.values()) + 1)


def label_changes(observations: DataFrame, store: BatchStore) -> Changes:
    """Label new rows and recompute the stored labels that depend on them."""
    incoming_df = observations.select(*_INPUT_COLUMNS)
    daily_counts = by_station_day(incoming_df).agg(F.count("*").alias("rows"))
    if store.is_empty():
        affected_df = with_targets(incoming_df)
    else:
        context_df = read_station_days(
            store,
            LABELS,
            _get_required_station_days(daily_counts, store.read(DAILY_ROW_COUNTS)),
        )
        combined_df = incoming_df.selectExpr("*", "true AS is_new").union(
            context_df.selectExpr(*_INPUT_COLUMNS, "false")
        )
        new_row_flags = {
            f"new_{n}": ("is_new", offset)
            for n, offset in enumerate(_DEPENDENCY_OFFSETS)
        }
        affected_df = with_targets(cut_lineage(combined_df), **new_row_flags).where(
            " OR ".join(new_row_flags)
        )
    labels = affected_df.select(
        *_INPUT_COLUMNS, "is_5_minutes_interval", *label_columns()
    )
    return {LABELS: labels, DAILY_ROW_COUNTS: daily_counts}


def _get_required_station_days(
    incoming_counts: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Return the station-days containing rows that may need relabeling, or rows that those depend on."""
    daily_counts = (
        stored_counts.join(incoming_counts, "station_id", "semi")
        .selectExpr(*STATION_DAY, "rows", "false AS touched")
        .union(incoming_counts.selectExpr(*STATION_DAY, "0L", "true"))
        .groupBy(*STATION_DAY)
        .agg(*alias_columns(rows="sum(rows)", touched="bool_or(touched)"))
    )
    station_window = Window.partitionBy("station_id")
    asc_window = station_window.orderBy("obs_date")
    desc_window = station_window.orderBy(F.desc("obs_date"))
    start_offset = F.col("upto") - F.col("rows")
    end_offset = F.col("upto")
    rows_between = F.least(
        start_offset - F.max(F.when(F.col("touched"), end_offset)).over(asc_window),
        F.min(F.when(F.col("touched"), start_offset)).over(desc_window) - end_offset,
    )
    return (
        daily_counts.withColumn("upto", F.sum("rows").over(asc_window))
        .withColumn("rows_between", rows_between)
        .where(F.col("rows_between") < len(_DEPENDENCY_OFFSETS))
        .select(*STATION_DAY)
    )
