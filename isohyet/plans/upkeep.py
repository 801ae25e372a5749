"""Table maintenance jobs. Input tables are not modified unless ``append`` is set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.operators import merging, payloads, validation, versions
from isohyet.operators.filters import has_key, filter_usable
from isohyet.operators.joins import anti_join
from isohyet.operators.versions import OBSERVATION_KEY
from isohyet.schema import HISTORY_FIELDS, OBSERVATION_SCHEMA, TABLE_SCHEMAS
from isohyet.sources.archive import read_archive, write_archive
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.sources.landing import read_payloads
from isohyet.sources.tables import (
    append_to_table,
    read_observations,
    read_table,
    write_table,
)
from isohyet.streaming.arrivals import BAD_PAYLOADS, OBSERVATIONS
from isohyet.streaming.totals import DAILY_TEMPERATURES, daily_temperature_changes
from isohyet.workspace import resolve_output_folder, run_concurrently

MERGED_MEASUREMENTS = Table(
    "measurements", f"{OBSERVATION_SCHEMA}, action string", key=OBSERVATION_KEY
)
KEYLESS_ELEMENTS = Table(
    "keyless_elements", OBSERVATIONS.schema, key=("payload_id", "obs_position")
)
KEYLESS_MEASUREMENTS = Table("keyless_measurements", TABLE_SCHEMAS["measurements"])
STATION_REGISTER = Table(
    "stations", f"{TABLE_SCHEMAS['stations']}, action string", key=("station_id",)
)


def validate_measurements(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Split the measurements into clean and quarantined rows, and return all rule violations.

    A single pass writes each row to the ``verdict=clean`` or ``verdict=quarantined`` partition, so
    every input row appears in exactly one of them.
    """
    validated_df = validation.with_rule_violations(
        read_table(spark, source, "measurements")
    )
    verdict = F.expr("if(size(broken_rules) = 0, 'clean', 'quarantined')")
    folder = resolve_output_folder(spark, output, "validated")
    output_df = write_table(
        validated_df.withColumn("verdict", verdict), folder, "verdict"
    )
    return output_df.where("verdict = 'quarantined'").selectExpr(
        "id", "explode(broken_rules) AS rule", *OBSERVATION_KEY
    )


def dedupe_measurements(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the last loaded version of each observation, and report conflicts among duplicates."""
    observations = read_observations(spark, source)
    deduplicated_df = versions.deduplicate_observations(observations)
    report_columns = ("qc_status", "temperature_avg", "precipitation_rate")
    _, duplicate_counts = run_concurrently(
        spark,
        lambda: write_table(
            deduplicated_df, resolve_output_folder(spark, output, "deduplicated")
        ),
        lambda: versions.count_duplicates(observations, *report_columns),
    )
    return duplicate_counts.withColumnRenamed("id", "kept_id")


def upsert_measurements(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert fetched history into a copy of the measurements, keyed by station and time.

    Each run first syncs new and changed measurements to the copy, without overwriting rows that
    came from a payload, and then commits the incoming rows. The merge is idempotent. Invalid
    payloads and rows with a missing key are quarantined.
    """
    folder = resolve_output_folder(spark, output, "merged_measurements")
    store = BatchStore(
        spark,
        folder,
        MERGED_MEASUREMENTS,
        BAD_PAYLOADS,
        KEYLESS_ELEMENTS,
        KEYLESS_MEASUREMENTS,
    )
    measurements = read_table(spark, source, "measurements")

    def sync_source_changes() -> None:
        deduplicated_df = versions.max_row_per_group(
            filter_usable(measurements), OBSERVATION_KEY, "id"
        ).drop("id")
        missing_key_df = anti_join(
            measurements.where(~has_key()), store.read(KEYLESS_MEASUREMENTS), ["id"]
        )
        changes_df = merging.detect_source_changes(
            deduplicated_df, store.read(MERGED_MEASUREMENTS), OBSERVATION_KEY
        )
        store.commit(
            {MERGED_MEASUREMENTS: changes_df, KEYLESS_MEASUREMENTS: missing_key_df}
        )

    raw_payloads = read_payloads(spark, source, "history_payloads", landing)
    _, parsed_df = run_concurrently(
        spark, sync_source_changes, lambda: payloads.parse_history(raw_payloads)
    )
    flattened_df = payloads.flatten(parsed_df, HISTORY_FIELDS, *payloads.PAYLOAD_ORDER)
    incoming_df = merging.get_latest_observations(flattened_df)
    store.commit(
        {
            MERGED_MEASUREMENTS: merging.with_action(
                incoming_df, store.read(MERGED_MEASUREMENTS), OBSERVATION_KEY
            ),
            BAD_PAYLOADS: payloads.rejected(parsed_df),
            KEYLESS_ELEMENTS: flattened_df.where(~has_key()).drop("fetched_at"),
        }
    )
    return store.read(MERGED_MEASUREMENTS)


def new_measurements(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Return fetched observations missing from the measurements table, continuing its id sequence.

    With ``append``, they are appended to the source table and become visible to reports and streams.
    An interrupted run is completed by the next run.
    """
    raw_payloads = read_payloads(spark, source, "history_payloads", landing)
    fetched_df = merging.get_latest_observations(
        payloads.history_observations(raw_payloads)
    )
    new_df = merging.build_new_measurements(
        fetched_df, read_table(spark, source, "measurements")
    )
    if append and not new_df.isEmpty():
        append_to_table(new_df, source, "measurements")
    return new_df


def upsert_stations(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert metadata from current-conditions payloads into a copy of the stations table, keyed by station."""
    store = BatchStore(
        spark, resolve_output_folder(spark, output, "register"), STATION_REGISTER
    )
    stations = merging.deduplicate_stations(read_table(spark, source, "stations"))
    store.commit(
        {
            STATION_REGISTER: merging.detect_source_changes(
                stations, store.read(STATION_REGISTER), STATION_REGISTER.key
            )
        }
    )
    updates = merging.get_station_updates(
        read_payloads(spark, source, "current_payloads", landing)
    )
    store.commit(
        {
            STATION_REGISTER: merging.with_action(
                updates, store.read(STATION_REGISTER), STATION_REGISTER.key
            )
        }
    )
    return store.read(STATION_REGISTER)


def refresh_daily_stats(
    spark: SparkSession, source: str, *, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update the stored daily temperature statistics with newly loaded measurements.

    Rows above the last processed id are split into ``loads`` id ranges. Each range rewrites only
    the affected station-days and is committed with its upper bound as the batch number.
    """
    if loads < 1:
        raise ValueError("at least one load is needed")
    store = BatchStore(
        spark, resolve_output_folder(spark, output, "daily_stats"), DAILY_TEMPERATURES
    )
    pending_df = read_observations(spark, source)
    if not store.is_empty():
        pending_df = pending_df.where(F.col("id") > store.last_batch())
    min_id, max_id = pending_df.agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // loads + 1
        for start_id in range(min_id, max_id + 1, range_size):
            end_id = min(start_id + range_size - 1, max_id)
            batch_df = pending_df.where(F.col("id").between(start_id, end_id))
            store.commit(daily_temperature_changes(batch_df, store), batch=end_id)
    return store.read(DAILY_TEMPERATURES).drop("temp_sum", "temp_count")


def archive_measurements(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Archive the measurements partitioned by local date, and return statistics for every partition.

    With ``start`` or ``end``, only the partitions in that inclusive date range are overwritten.
    """
    folder = resolve_output_folder(spark, output, "archive")
    date_range = (start or date.min, end or date.max) if start or end else None
    write_archive(read_table(spark, source, "measurements"), folder, date_range)
    return (
        read_archive(spark, folder)
        .groupBy("obs_date")
        .agg(
            *alias_columns(
                row_count="count(*)",
                station_count="count(DISTINCT station_id)",
                qc_passed="count_if(qc_status = 1)",
                min_id="min(id)",
                max_id="max(id)",
            )
        )
    )
