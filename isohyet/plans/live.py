"""Streaming jobs that read source files and incrementally update a table in ``output``.

Each job processes the files added since its last run with that ``output`` and returns the table.
Results are independent of row arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isohyet.models import DEFAULT_CUTOFF, rain
from isohyet.models.linear import load_or_train
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.sources.tables import read_observations, read_table
from isohyet.streaming import arrivals, episodes, labels, totals
from isohyet.streaming.runner import run, stream_observations, stream_table
from isohyet.workspace import resolve_output_folder


def stream_ingest_history(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append observations from incoming history payloads and quarantine invalid payloads."""
    store = _open_store(spark, output, arrivals.OBSERVATIONS, arrivals.BAD_PAYLOADS)
    run(
        stream_table(spark, source, "history_payloads", landing),
        store,
        arrivals.history_changes,
    )
    return store.read(arrivals.OBSERVATIONS)


def stream_rainfall_snapshot(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the latest map point per station; stale or failed polls never overwrite it."""
    store = _open_store(spark, output, arrivals.SNAPSHOT)
    run(
        stream_table(spark, source, "current_payloads", landing),
        store,
        arrivals.snapshot_changes,
    )
    return store.read(arrivals.SNAPSHOT).drop("fetched_at", "obs_position")


def stream_unique_readings(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate observations, keeping each record from the first micro-batch that contains it."""
    store = _open_store(spark, output, arrivals.UNIQUE_READINGS)
    stream = stream_observations(spark, source, "temperature_avg", "precipitation_rate")
    run(stream, store, arrivals.unique_reading_changes)
    return store.read(arrivals.UNIQUE_READINGS)


def stream_daily_extremes(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the rainfall total, maximum temperature and maximum gust per station-day."""
    store = _open_store(spark, output, totals.DAILY_EXTREMES)
    reading_cols = ("precipitation_total", "temperature_avg", "wind_gust_avg")
    run(
        stream_observations(spark, source, *reading_cols),
        store,
        totals.daily_extreme_changes,
    )
    return store.read(totals.DAILY_EXTREMES)


def stream_wind_rose(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Maintain daily wind direction counts per neighborhood."""
    store = _open_store(spark, output, totals.WIND_COUNTS)
    neighborhood_names = read_table(spark, source, "neighborhood_names")
    stream = stream_observations(spark, source, "wind_direction_avg", "wind_gust_avg")
    run(
        stream,
        store,
        partial(totals.wind_count_changes, neighborhood_names=neighborhood_names),
    )
    return store.read(totals.WIND_COUNTS)


def stream_sliding_conditions(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate each station's gusts and rain over 30-minute windows that slide every 10 minutes."""
    store = _open_store(spark, output, totals.HALF_HOURS)
    stream = stream_observations(spark, source, "wind_gust_avg", "precipitation_rate")
    run(stream, store, totals.half_hour_changes)
    return store.read(totals.HALF_HOURS).drop("rate_sum", "rate_count")


def stream_rain_labels(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Maintain rain nowcast labels, correcting those affected by late-arriving rows."""
    store = _open_store(spark, output, labels.LABELS, labels.DAILY_ROW_COUNTS)
    run(
        stream_observations(spark, source, "precipitation_rate"),
        store,
        labels.label_changes,
    )
    return store.read(labels.LABELS).drop("precipitation_rate")


def stream_rain_alerts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Emit an alert when a station reports rain, at most once per hour."""
    store = _open_store(spark, output, episodes.ALERTS, episodes.WET_INSTANTS)
    run(
        stream_observations(spark, source, "precipitation_rate"),
        store,
        episodes.alert_changes,
    )
    return store.read(episodes.ALERTS)


def stream_online_sessions(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Track each station's online sessions, merging them when late-arriving rows close a gap."""
    store = _open_store(spark, output, episodes.SESSIONS)
    run(stream_observations(spark, source), store, episodes.session_changes)
    return store.read(episodes.SESSIONS)


def stream_confirm_rain_reports(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Confirm rain in live polls against the station's QC-passed measurements, in any arrival order."""
    store = _open_store(spark, output, episodes.REPORTS, episodes.RATED_INSTANTS)
    polls = stream_table(spark, source, "current_payloads", landing)
    observations = stream_observations(spark, source, "precipitation_rate")
    combined_stream = polls.unionByName(observations, allowMissingColumns=True)
    run(combined_stream, store, episodes.confirmation_changes)
    return store.read(episodes.REPORTS)


def stream_rain_scoring(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of rain in 10 minutes for each live poll on or after ``cutoff``.

    The first run trains the model on measurements before ``cutoff`` and saves it.
    """
    store = _open_store(spark, output, arrivals.RAIN_SCORES)
    model = load_or_train(
        spark,
        f"{store.path}/model.json",
        cutoff,
        lambda: rain.train_for_polls(read_observations(spark, source), cutoff),
    )
    scores = rain.score_polls(
        stream_table(spark, source, "current_payloads", landing), model, cutoff
    )
    run(scores, store, lambda batch_df, _: {arrivals.RAIN_SCORES: batch_df})
    return store.read(arrivals.RAIN_SCORES)


def _open_store(spark: SparkSession, output: str | None, *tables: Table) -> BatchStore:
    return BatchStore(
        spark, resolve_output_folder(spark, output, tables[0].name), *tables
    )
