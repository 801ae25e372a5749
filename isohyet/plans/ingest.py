"""Jobs that ingest observations from backfill requests, API payloads and uploaded files.

Payloads are read from the source tables, or from a ``landing`` folder for jobs that accept one.
See :mod:`isohyet.sources.landing` for the supported layouts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators import backfill, coverage, maps, observation_files, payloads
from isohyet.operators.filters import filter_by_stations
from isohyet.operators.joins import semi_join, anti_join
from isohyet.schema import HISTORY_FIELDS, OBSERVATION_SCHEMA, TABLE_SCHEMAS
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.sources.csv_export import write_csv
from isohyet.sources.folders import publishing
from isohyet.sources.landing import read_observation_files, read_payloads
from isohyet.sources.tables import read_observations, read_table, write_table
from isohyet.streaming.arrivals import OBSERVATIONS
from isohyet.workspace import (
    cut_lineage,
    resolve_output_folder,
    get_shuffle_partitions,
    repartition_for_parsing,
    run_concurrently,
)

LEDGER = Table(
    "ledger",
    "station_id string, obs_date date, status string, attempts bigint, payload_id bigint, "
    "observation_count bigint",
    key=("station_id", "obs_date"),
)
LOADED_FILES = Table(
    "loaded_files", "file_id bigint, file_name string, received_at timestamp"
)
LOADED_LINES = Table(
    "observations", f"file_id bigint, line_no bigint, {OBSERVATION_SCHEMA}"
)
REJECTED_LINES = Table(
    "rejected_lines",
    "file_id bigint, file_name string, line_no bigint, line string, problem string",
)

_STATION_DAY_KEY = ("station_id", "date_key")


def backfill_manifest(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Build the manifest of API calls for the backfill requests and write out invalid requests."""
    requests = read_table(spark, source, "backfill_requests")
    folder = resolve_output_folder(spark, output, "backfill_manifest")
    write_table(backfill.invalid_requests(requests), f"{folder}/invalid_requests")
    return backfill.build_manifest(requests)


def gap_backfill_requests(
    spark: SparkSession, source: str, *, min_completeness: float = 0.9
) -> DataFrame:
    """Generate backfill requests for each station's incomplete and missing days."""
    completeness = coverage.daily_completeness(read_observations(spark, source))
    return backfill.build_gap_requests(completeness, min_completeness)


def ingest_history(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
    stations: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Export the observations for each backfill request as CSV, one folder per request.

    Requests are read from the source and optionally filtered by ``stations``. If ``start`` and
    ``end`` are set, one request for that range is generated for each of ``stations`` instead.
    Each station-day uses its latest valid payload. Invalid requests, rejected payloads and days
    without a valid payload are written alongside the export.
    """
    requests = _load_requests(spark, source, stations, start, end)
    raw_payloads = filter_by_stations(
        read_payloads(spark, source, "history_payloads", landing), stations
    )
    if start and end:
        raw_payloads = raw_payloads.where(
            F.col("date_key").between(f"{start:%Y%m%d}", f"{end:%Y%m%d}")
        )
    manifest = backfill.build_manifest(requests)
    parsed_df = payloads.parse_history(
        semi_join(raw_payloads, manifest, _STATION_DAY_KEY)
    )
    # Unrequested payloads only need validation, so skip field conversion.
    unrequested_df = payloads.parse(
        anti_join(raw_payloads, manifest, _STATION_DAY_KEY), {}
    )
    rejected_df = payloads.rejected(parsed_df).unionByName(
        payloads.rejected(unrequested_df)
    )
    fetch_statuses = cut_lineage(backfill.with_fetch_status(manifest, parsed_df))
    observations = backfill.requested_observations(fetch_statuses, parsed_df)

    with publishing(
        spark, resolve_output_folder(spark, output, "ingest_history")
    ) as folder:
        export_path = f"{folder}/observations"
        run_concurrently(
            spark,
            lambda: write_csv(
                observations, export_path, index="row_index", folder_per="request_id"
            ),
            lambda: backfill.invalid_requests(requests).write.parquet(
                f"{folder}/invalid_requests"
            ),
            lambda: rejected_df.write.parquet(f"{folder}/bad_payloads"),
            lambda: fetch_statuses.where("payload_id IS NULL").write.parquet(
                f"{folder}/unanswered_days"
            ),
        )
    return observations


def resume_backfill(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
    days_per_step: int = 10_000_000,
) -> DataFrame:
    """Load the requested station-days that are still pending and return the full ledger.

    Work is split into batches of about ``days_per_step`` station-days. Each batch commits its
    observations and ledger entries together. Failed and missing days are retried on every run.
    """
    store = BatchStore(
        spark, resolve_output_folder(spark, output, "backfill"), LEDGER, OBSERVATIONS
    )
    completed_days = store.read(LEDGER).where("status IN ('loaded', 'empty')")
    manifest = backfill.build_manifest(read_table(spark, source, "backfill_requests"))
    pending_days = cut_lineage(
        manifest.select(*LEDGER.key, "date_key")
        .distinct()
        .join(completed_days, [*LEDGER.key], "anti")
    )
    raw_payloads = read_payloads(spark, source, "history_payloads", landing)
    for date_keys in _steps(pending_days, days_per_step):
        in_batch = F.col("date_key").between(date_keys[0], date_keys[-1])
        batch_days = pending_days.where(in_batch)
        parsed_df = payloads.parse_history(
            semi_join(raw_payloads.where(in_batch), batch_days, _STATION_DAY_KEY)
        )
        ledger_updates = cut_lineage(
            backfill.with_fetch_status(batch_days, parsed_df).drop("date_key")
        )
        selected_payloads = parsed_df.join(ledger_updates, "payload_id", "semi")
        store.commit(
            {
                LEDGER: ledger_updates,
                OBSERVATIONS: payloads.flatten(
                    selected_payloads, HISTORY_FIELDS, "payload_id"
                ),
            }
        )
    return store.read(LEDGER)


def load_observation_files(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load new CSV files into the observation table and return the table.

    Lines that are truncated or missing a key are quarantined with their file and line number.
    """
    folder = resolve_output_folder(spark, output, "observation_files")
    store = BatchStore(spark, folder, LOADED_FILES, LOADED_LINES, REJECTED_LINES)
    loaded_files = store.read(LOADED_FILES)
    if landing is None:
        files = read_table(spark, source, "observation_files")
    else:
        files = read_observation_files(spark, landing, loaded_files)
        _check_unique_file_ids(files.drop("csv_text").unionByName(loaded_files))
    pending_files = anti_join(files.drop("csv_text"), loaded_files, ["file_id"])
    (min_received_micros,) = pending_files.agg(
        F.unix_micros(F.min("received_at"))
    ).first()
    if min_received_micros is not None:
        # Avoid reading files received before the earliest pending file.
        recent_files = files.where(
            F.col("received_at") >= F.timestamp_micros(F.lit(min_received_micros))
        )
        new_files = cut_lineage(
            anti_join(repartition_for_parsing(recent_files), loaded_files, ["file_id"])
        )
        store.commit(
            {
                LOADED_FILES: new_files.drop("csv_text"),
                LOADED_LINES: observation_files.accepted_lines(new_files),
                REJECTED_LINES: observation_files.rejected_lines(new_files),
            }
        )
    return store.read(LOADED_LINES)


def rainfall_snapshot(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
    station_lists: Sequence[str] | None = None,
    reading: str = maps.RAIN_TOTAL_FIELD,
) -> DataFrame:
    """Export map points of today's rainfall, or another ``reading``, for each station list.

    ``station_lists`` overrides the source's lists; each is a string of IDs separated by ``", "``.
    Entries whose latest poll is missing, invalid or empty are reported and skipped.
    """
    if station_lists is None:
        lists_df = read_table(spark, source, "station_lists")
    else:
        lists_df = spark.createDataFrame(
            enumerate(station_lists, 1), TABLE_SCHEMAS["station_lists"]
        )
    fields = maps.point_fields(reading)
    polls = read_payloads(spark, source, "current_payloads", landing)
    entries = cut_lineage(
        maps.join_latest_polls(lists_df, polls, fields).repartition(
            get_shuffle_partitions(spark), "list_id"
        )
    )
    points = maps.map_points(entries, fields)
    sorted_points = points.sortWithinPartitions(
        "list_id", "list_position", "obs_position"
    )
    skipped_entries = entries.where("reason IS NOT NULL").drop("observations")

    with publishing(
        spark, resolve_output_folder(spark, output, "rainfall_snapshot")
    ) as folder:
        run_concurrently(
            spark,
            lambda: write_csv(sorted_points, f"{folder}/points", folder_per="list_id"),
            lambda: skipped_entries.write.parquet(f"{folder}/skipped_stations"),
        )
    return points


def split_bad_payloads(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write accepted and rejected payloads separately and return all validation results.

    Payload bodies are written unchanged.
    """
    validation_results = payloads.with_rejection_reason(
        _read_all_payloads(spark, source)
    )
    verdict = F.expr("if(reason IS NULL, 'accepted', 'rejected')")
    folder = resolve_output_folder(spark, output, "payloads")
    return write_table(
        validation_results.withColumn("verdict", verdict), folder, "verdict"
    ).drop("body")


def rejected_payloads(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Run :func:`split_bad_payloads` and return the rejected payloads with their reasons."""
    validation_results = split_bad_payloads(spark, source, output=output)
    return validation_results.where("verdict = 'rejected'").drop("verdict")


def union_history_and_current(spark: SparkSession, source: str) -> DataFrame:
    """Union history and current observations by column name, filling missing columns with null."""
    common_cols = (
        "station_id",
        "obs_time_local",
        "qc_status",
        "precipitation_rate",
        "precipitation_total",
    )
    history = read_payloads(spark, source, "history_payloads")
    current = read_payloads(spark, source, "current_payloads")
    return payloads.union_sources(
        payloads.history_observations(history, *common_cols, "temperature_avg"),
        payloads.current_observations(
            current, *common_cols, "temperature", "neighborhood"
        ),
    ).drop("fetched_at")


def payload_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile all payload fields and their types to detect schema drift."""
    return payloads.profile_fields(_read_all_payloads(spark, source))


def _check_unique_file_ids(files: DataFrame) -> None:
    if (
        duplicate := files.distinct()
        .groupBy("file_id")
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(
            f"different files have the id {duplicate.file_id}; rename one of them"
        )


def _read_all_payloads(spark: SparkSession, source: str) -> DataFrame:
    history = read_payloads(spark, source, "history_payloads")
    return payloads.union_sources(
        history, read_payloads(spark, source, "current_payloads")
    )


def _load_requests(
    spark: SparkSession,
    source: str,
    stations: Sequence[str] | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    if start is None and end is None:
        return filter_by_stations(
            read_table(spark, source, "backfill_requests"), stations
        )
    if start is None or end is None or stations is None:
        raise ValueError("a date range needs a start, an end and stations")
    rows = [
        (request_id, station, str(start), str(end))
        for request_id, station in enumerate(stations, 1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["backfill_requests"])


def _steps(pending_days: DataFrame, days_per_step: int) -> Iterator[list[str]]:
    """Yield sorted batches of pending dates, ending each once it reaches ``days_per_step`` station-days."""
    batch, station_day_count = [], 0
    for date_key, count in sorted(pending_days.groupBy("date_key").count().collect()):
        batch.append(date_key)
        station_day_count += count
        if station_day_count >= days_per_step:
            yield batch
            batch, station_day_count = [], 0
    if batch:
        yield batch
