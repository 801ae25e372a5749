"""Standard measurement reports and a restartable job that runs all of them."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.clock import LocalTime, as_datetime, timestamp_ntz_literal
from isohyet.functions.columns import alias_columns
from isohyet.functions.weather import RAIN_RATE_THRESHOLD, is_windy, qc_passed
from isohyet.operators import labels, storms, temperature, wind
from isohyet.operators.filters import days_before_latest, in_time_range
from isohyet.operators.grouping import STATION_DAY, by_station_day
from isohyet.operators.ordering import with_row_index
from isohyet.sources.csv_export import write_csv
from isohyet.sources.folders import exists, read_text, write_text
from isohyet.sources.tables import (
    check_schema,
    read_observations,
    read_table,
    write_table,
)
from isohyet.workspace import cut_lineage, resolve_output_folder, run_concurrently

# Default storm period, as (year, month, day, hour, minute, second).
STORM_START = (2023, 7, 22, 0, 0, 0)
STORM_END = (2023, 8, 3, 23, 59, 59)

_LOOKUP_TABLES = ("stations", "neighborhood_names", "monthly_normals")


def daily_temperature_summary(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    stations: Sequence[str] | None = None,
    days: int = temperature.LOOK_BACK_DAYS,
    since: LocalTime | None = None,
) -> DataFrame:
    """Export each station's recent daily lows, highs and means with the monthly normals.

    The CSV files are ordered by date. ``days`` is the lookback from each station's latest date.
    Set ``since`` to skip earlier rows and avoid scanning the full history.
    """
    _check_look_back(days)
    lookups = (read_table(spark, source, table) for table in _LOOKUP_TABLES)
    observations = _filter_since(read_observations(spark, source, stations), since)
    summary = cut_lineage(temperature.daily_summary(observations, *lookups, days))
    folder = resolve_output_folder(spark, output, "daily_temperature_summary")
    write_csv(summary.orderBy("obs_date", "station_id"), folder)
    return summary


def wind_rose(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    stations: Sequence[str] | None = None,
    days: int = wind.LOOK_BACK_DAYS,
    width: int = wind.BIN_WIDTH,
    since: LocalTime | None = None,
) -> DataFrame:
    """Export the daily frequency of each wind direction per neighborhood, as CSV with a row index.

    Set ``since`` to skip earlier rows and avoid scanning the full history.
    """
    _check_look_back(days)
    neighborhoods = read_table(spark, source, "neighborhood_names")
    rose_df = wind.build_wind_rose(
        _filter_since(read_observations(spark, source, stations), since),
        neighborhoods,
        days,
        width,
    )
    indexed_df = with_row_index(rose_df, *wind.ROSE_KEY)
    write_csv(
        indexed_df, resolve_output_folder(spark, output, "wind_rose"), index="row_index"
    )
    return indexed_df.drop("row_index")


def storm_daily_extremes(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    stations: Sequence[str] | None = None,
    start: LocalTime = STORM_START,
    end: LocalTime = STORM_END,
    include_pressure: bool = False,
) -> DataFrame:
    """Export each station's daily extremes over a storm period as long-format CSV.

    Both bounds are inclusive local times. Rows are included regardless of QC status.
    """
    _check_period(start, end)
    parameters = [*storms.DASHBOARD_PARAMETERS]
    if include_pressure:
        parameters.append(storms.MINIMUM_PRESSURE)
    observations = read_observations(spark, source, stations).where(
        in_time_range(start, end)
    )
    extremes = cut_lineage(storms.daily_extremes(observations, parameters))
    write_csv(extremes, resolve_output_folder(spark, output, "storm_daily_extremes"))
    return extremes


def rain_training_set(
    spark: SparkSession,
    source: str,
    *,
    table: str = "measurements",
    stations: Sequence[str] | None = None,
    threshold: float = RAIN_RATE_THRESHOLD,
) -> DataFrame:
    """Build features and labels for predicting rain 10, 20 and 30 minutes ahead."""
    return labels.build_training_set(
        read_observations(spark, source, stations, table), threshold=threshold
    )


def run_all_reports(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    stations: Sequence[str] | None = None,
    temperature_days: int = temperature.LOOK_BACK_DAYS,
    wind_days: int = wind.LOOK_BACK_DAYS,
    start: LocalTime = STORM_START,
    end: LocalTime = STORM_END,
) -> DataFrame:
    """Write all four reports to separate folders and return a summary of each report's input rows.

    A report's folder appears only once the report is complete. Rerunning with the same ``output``
    and parameters writes only the missing reports.
    """
    _check_look_back(temperature_days)
    _check_look_back(wind_days)
    _check_period(start, end)
    run_concurrently(
        spark,
        *(
            partial(check_schema, spark, source, t)
            for t in ("measurements", *_LOOKUP_TABLES)
        ),
    )

    folder = resolve_output_folder(spark, output, "reports")
    parameters = {
        "stations": None if stations is None else sorted(stations),
        "temperature_days": temperature_days,
        "wind_days": wind_days,
        "start": as_datetime(start).isoformat(),
        "end": as_datetime(end).isoformat(),
    }
    _check_run_parameters(spark, folder, json.dumps(parameters))

    report_filters = {
        "daily_temperature_summary": (qc_passed(), temperature_days),
        "wind_rose": (qc_passed() & is_windy(), wind_days),
        "storm_daily_extremes": (in_time_range(start, end), None),
        "rain_training_set": (F.lit(True), None),
    }
    writers = {
        "daily_temperature_summary": lambda path: daily_temperature_summary(
            spark, source, output=path, stations=stations, days=temperature_days
        ),
        "wind_rose": lambda path: wind_rose(
            spark, source, output=path, stations=stations, days=wind_days
        ),
        "storm_daily_extremes": lambda path: storm_daily_extremes(
            spark, source, output=path, stations=stations, start=start, end=end
        ),
        "rain_training_set": lambda path: write_table(
            rain_training_set(spark, source, stations=stations), path
        ),
        "run_record": lambda path: write_table(
            _build_run_record(
                read_observations(spark, source, stations), report_filters
            ),
            path,
        ),
    }
    pending_outputs = [
        name for name in writers if not exists(spark, f"{folder}/{name}")
    ]
    run_concurrently(
        spark, *(partial(writers[name], f"{folder}/{name}") for name in pending_outputs)
    )
    return spark.read.parquet(f"{folder}/run_record")


def _filter_since(observations: DataFrame, since: LocalTime | None) -> DataFrame:
    if since is None:
        return observations
    return observations.where(F.col("obs_time_local") >= timestamp_ntz_literal(since))


def _check_look_back(days: int) -> None:
    if days < 0:
        raise ValueError(f"a look-back can't be negative: {days} days")


def _check_period(start: LocalTime, end: LocalTime) -> None:
    if as_datetime(start) > as_datetime(end):
        raise ValueError(f"the period ends before it starts: {start} to {end}")


def _check_run_parameters(spark: SparkSession, folder: str, parameters: str) -> None:
    """Save the parameters on the first run and reject a restart that uses different ones."""
    path = f"{folder}/_parameters.json"
    if not exists(spark, path):
        write_text(spark, path, parameters)
    elif (saved_parameters := read_text(spark, path)) != parameters:
        raise ValueError(
            f"{folder} holds a run with other parameters: {saved_parameters}"
        )


def _build_run_record(
    observations: DataFrame, report_filters: dict[str, tuple[Column, int | None]]
) -> DataFrame:
    """Compute the row count, station count and date range matching each report's filter and lookback."""
    daily_counts = by_station_day(observations).agg(
        *alias_columns(
            **{
                report: F.count_if(condition)
                for report, (condition, _) in report_filters.items()
            }
        )
    )
    lookback_columns = {
        report: F.when(days_before_latest() <= days, F.col(report))
        for report, (_, days) in report_filters.items()
        if days is not None
    }
    report_counts = daily_counts.withColumns(lookback_columns).unpivot(
        list(STATION_DAY), list(report_filters), "report", "rows"
    )
    # Add a placeholder row per report so that reports with no matching rows still appear.
    reports = observations.sparkSession.range(1).select(
        F.explode(F.lit(list(report_filters))).alias("report")
    )
    return (
        report_counts.where("rows > 0")
        .unionByName(reports, allowMissingColumns=True)
        .groupBy("report")
        .agg(
            *alias_columns(
                selected_rows="coalesce(sum(rows), 0)",
                station_count="count(DISTINCT station_id)",
                first_date="min(obs_date)",
                last_date="max(obs_date)",
            )
        )
    )
