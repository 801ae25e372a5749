"""Jobs that query, inspect and export raw measurements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.clock import LocalTime, local_date
from isohyet.operators import ordering, validation, wind
from isohyet.operators.filters import in_time_range, nan_as_null
from isohyet.plans.reports import STORM_END, STORM_START
from isohyet.sources.csv_export import read_csv, write_csv
from isohyet.sources.database import read_database_query
from isohyet.sources.tables import read_raw_table, read_table, run_query
from isohyet.workspace import resolve_output_folder

# Wind rose input: non-calm rows that passed QC, within :days of their station's latest row.
# Including the date in the join key reduces skew by spreading a high-volume station across tasks.
WIND_EXTRACT = """
WITH dated AS (
    SELECT *, to_date(obs_time_local) AS obs_date_local FROM measurements
), station_days AS (
    SELECT station_id, obs_date_local, max(obs_date_local) OVER (PARTITION BY station_id) AS latest
    FROM dated
    GROUP BY station_id, obs_date_local
)
SELECT station_id, obs_date_local, obs_time_local,
       wind_direction_avg AS avg_wind_dir, wind_gust_avg AS avg_wind_gust
FROM dated JOIN station_days USING (station_id, obs_date_local)
WHERE qc_status = 1 AND wind_gust_avg > 0 AND datediff(latest, obs_date_local) <= :days
"""


def read_sql_query(
    spark: SparkSession,
    source: str,
    *,
    query: str = WIND_EXTRACT,
    parameters: Mapping[str, object] | None = None,
    tables: Sequence[str] = ("measurements",),
    in_database: bool = False,
) -> DataFrame:
    """Run a SQL query with named parameters against tables in a folder, catalog or database.

    The query runs in Spark by default. Set ``in_database`` to push it down to the database, which
    is useful for queries that use the database's dialect and return a small result.
    """
    if in_database:
        return read_database_query(spark, source, query, parameters)
    if parameters is None and query == WIND_EXTRACT:
        parameters = {"days": wind.LOOK_BACK_DAYS}
    return run_query(spark, source, query, parameters, tables)


def read_table_range(
    spark: SparkSession,
    source: str,
    *,
    table: str = "measurements",
    start: LocalTime = STORM_START,
    end: LocalTime = STORM_END,
) -> DataFrame:
    """Read a table's rows in a local time range, dropping ``id`` and adding ``obs_day``."""
    filtered_df = read_raw_table(spark, source, table).where(in_time_range(start, end))
    return nan_as_null(filtered_df.drop("id")).withColumn("obs_day", local_date())


def export_indexed_csv(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export all measurements in time order as CSV with a row index, and read the files back."""
    measurements = read_table(spark, source, "measurements")
    indexed_df = ordering.with_row_index(
        measurements, F.asc_nulls_last("obs_time_local"), "id"
    ).drop("id")
    folder = resolve_output_folder(spark, output, "measurements_csv")
    write_csv(indexed_df, folder, index="row_index")
    return read_csv(spark, folder, indexed_df.schema)


def profile_columns(
    spark: SparkSession, source: str, *, table: str = "measurements"
) -> DataFrame:
    """Report the type and completeness of every column of a table."""
    return validation.profile(read_raw_table(spark, source, table))


def first_and_last_rows(
    spark: SparkSession, source: str, *, count: int = 10
) -> DataFrame:
    """Return the earliest and latest ``count`` measurements across the whole table."""
    timestamped_df = read_table(spark, source, "measurements").where(
        "obs_time_local IS NOT NULL"
    )
    selected_df = timestamped_df.select(
        "id", "station_id", "obs_time_local", "qc_status", "temperature_avg"
    )
    return ordering.head_and_tail(
        nan_as_null(selected_df), count, "obs_time_local", "id"
    )
