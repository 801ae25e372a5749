"""Expand manually entered backfill requests into station-days and match them to fetched payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.functions.parsing import cast_text
from isohyet.operators.coverage import SLOTS_PER_DAY
from isohyet.operators.joins import join_summary
from isohyet.operators.payloads import PAYLOAD_ORDER, flatten
from isohyet.schema import HISTORY_FIELDS, OBSERVATION_COLUMNS
from isohyet.workspace import cut_lineage, get_shuffle_partitions

# API path templates for a station's daily history and current conditions, and the date format used
# in the history path. The fetcher adds the host and its access key.
HISTORY_PATH = "/v2/pws/history/all?stationId=%s&format=json&units=m&date=%s"
CURRENT_PATH = "/v2/pws/observations/current?stationId=%s&format=json&units=m"
DATE_KEY_FORMAT = "yyyyMMdd"

# A request with more rows than this is written by several tasks.
_ROWS_PER_FILE = 500_000


def with_validation_error(requests: DataFrame) -> DataFrame:
    """Add the parsed ``first_day`` and ``last_day``, and a ``problem`` code for invalid requests."""
    parsed_dates = alias_columns(
        first_day=cast_text("start_date", "date"),
        last_day=cast_text("end_date", "date"),
    )
    error_sql = """CASE
        WHEN station_id IS NULL THEN 'no_station'
        WHEN first_day IS NULL THEN 'bad_start_date'
        WHEN last_day IS NULL THEN 'bad_end_date'
        WHEN first_day > last_day THEN 'reversed_range' END"""
    return requests.select("*", *parsed_dates).withColumn("problem", F.expr(error_sql))


def invalid_requests(requests: DataFrame) -> DataFrame:
    return (
        with_validation_error(requests)
        .where("problem IS NOT NULL")
        .drop("first_day", "last_day")
    )


def build_manifest(requests: DataFrame) -> DataFrame:
    """Return one row per valid request and day in its inclusive range, with the API path to call."""
    return (
        with_validation_error(requests)
        .where("problem IS NULL")
        .selectExpr(
            "request_id",
            "explode(sequence(first_day, last_day)) AS obs_date",
            "station_id",
        )
        .withColumn("date_key", F.date_format("obs_date", DATE_KEY_FORMAT))
        .withColumn(
            "request_path", F.format_string(HISTORY_PATH, "station_id", "date_key")
        )
    )


def build_gap_requests(
    completeness: DataFrame, min_completeness: float = 0.9, max_days: int = 90
) -> DataFrame:
    """Group each station's consecutive incomplete days into backfill requests of up to ``max_days``.

    ``missing_slots`` is the number of five-minute readings that a request could recover.
    """
    # Gaps and islands: the date minus its row number is constant within a run of consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    run_start = F.min("obs_date").over(Window.partitionBy("station_id", "run"))
    return (
        completeness.where(F.col("completeness") < min_completeness)
        .withColumn("run", F.date_sub("obs_date", row_number))
        .withColumn("part", F.floor(F.datediff("obs_date", run_start) / max_days))
        .groupBy("station_id", "run", "part")
        .agg(
            *alias_columns(
                start_date="string(min(obs_date))",
                end_date="string(max(obs_date))",
                missing_slots=f"sum({SLOTS_PER_DAY} - slots_filled)",
            )
        )
        .drop("run", "part")
    )


def with_fetch_status(station_days: DataFrame, parsed_payloads: DataFrame) -> DataFrame:
    """Add each station-day's fetch status, derived from its parsed payloads.

    ``attempts`` counts a day's payloads; ``payload_id`` and ``observation_count`` describe the latest
    valid one. The ``status`` is loaded, empty, failed (no valid payload) or missing (no attempts).
    """
    payload_struct_sql = f"struct({', '.join(PAYLOAD_ORDER)}, bigint(size(observations)) AS observation_count)"
    fetch_summary = parsed_payloads.groupBy("station_id", "date_key").agg(
        *alias_columns(
            _attempts="count(*)",
            _best=f"max({payload_struct_sql}) FILTER (WHERE reason IS NULL)",
        )
    )
    return station_days.join(fetch_summary, ["station_id", "date_key"], "left").select(
        *station_days.columns,
        *alias_columns(
            status="""CASE
                WHEN _attempts IS NULL THEN 'missing'
                WHEN _best IS NULL THEN 'failed'
                WHEN _best.observation_count = 0 THEN 'empty'
                ELSE 'loaded' END""",
            attempts="coalesce(_attempts, 0)",
            payload_id="_best.payload_id",
            observation_count="_best.observation_count",
        ),
    )


def requested_observations(
    fetch_statuses: DataFrame, parsed_payloads: DataFrame
) -> DataFrame:
    """Return each request's observations with a ``row_index`` ordered by day, then array position.

    The index is derived from cumulative daily counts, avoiding a window or sort over observations.
    Daily payloads are repartitioned and sorted once, as required to write one directory per request,
    then materialized for reuse.
    """
    request_window = Window.partitionBy("request_id").orderBy("obs_date")
    row_offset = F.sum("observation_count").over(request_window) - F.col(
        "observation_count"
    )
    payload_offsets = fetch_statuses.where("status = 'loaded'").select(
        "request_id", "payload_id", row_offset.alias("first_row")
    )
    daily_payloads = join_summary(
        parsed_payloads, payload_offsets, ["payload_id"], "inner"
    ).repartition(
        get_shuffle_partitions(parsed_payloads.sparkSession),
        "request_id",
        F.expr(f"first_row DIV {_ROWS_PER_FILE}"),
    )
    sorted_payloads = cut_lineage(
        daily_payloads.sortWithinPartitions("request_id", "first_row")
    )
    return flatten(
        sorted_payloads, HISTORY_FIELDS, "request_id", "first_row"
    ).selectExpr(
        "request_id", "first_row + obs_position AS row_index", *OBSERVATION_COLUMNS
    )
