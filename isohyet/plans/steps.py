"""Individual report steps, each run over the full tables.

They expose a report's intermediate results, which helps when debugging an unexpected value. Each
is a thin wrapper around the same operators that the reports use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions import clock, weather
from isohyet.functions.columns import alias_columns
from isohyet.operators import (
    backfill,
    enrich,
    filters,
    labels,
    maps,
    observation_files,
    ordering,
    payloads,
    rainfall,
    storms,
    temperature,
    wind,
)
from isohyet.operators.grouping import STATION_DAY, by_station_day
from isohyet.operators.versions import OBSERVATION_KEY
from isohyet.plans.nowcasting import AUDIT_DAY
from isohyet.plans.reports import STORM_END, STORM_START
from isohyet.schema import HISTORY_FIELDS
from isohyet.sources import csv_export
from isohyet.sources.landing import read_payloads
from isohyet.sources.tables import read_observations, read_table
from isohyet.workspace import resolve_output_folder

# Flattened payload field name to column. Nested names use underscores because dots would need quoting.
_FIELD_COLUMNS = {
    field.replace(".", "_"): column for field, column in HISTORY_FIELDS.items()
}
_STEPS = tuple(labels.HORIZONS.values())


# Reading and writing


def read_history(
    spark: SparkSession,
    source: str,
    *,
    landing: str | None = None,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read observations from all valid history payloads.

    ``extra_fields`` maps additional fields to extract to their SQL types: {"tz": "string", "epoch": "bigint"}.
    """
    raw_payloads = read_payloads(spark, source, "history_payloads", landing)
    return payloads.extended_history_observations(raw_payloads, extra_fields or {})


def read_current(
    spark: SparkSession, source: str, *, landing: str | None = None
) -> DataFrame:
    """Read observations from valid current-conditions payloads for stations in any station list."""
    listed_stations = maps.explode_station_lists(
        read_table(spark, source, "station_lists")
    )
    raw_payloads = read_payloads(spark, source, "current_payloads", landing)
    return payloads.current_observations(
        filters.filter_by_stations(raw_payloads, listed_stations)
    )


def flatten_observations(spark: SparkSession, source: str) -> DataFrame:
    """Return flattened history observations with columns named after the payload fields."""
    column_to_field = {column: field for field, column in _FIELD_COLUMNS.items()}
    return (
        read_history(spark, source)
        .drop("fetched_at")
        .withColumnsRenamed(column_to_field)
    )


def fetched_and_uploaded(spark: SparkSession, source: str) -> DataFrame:
    """Union fetched and uploaded observations by column name, keeping duplicates."""
    uploaded_df = observation_files.accepted_lines(
        read_table(spark, source, "observation_files")
    )
    return read_history(spark, source).unionByName(
        uploaded_df, allowMissingColumns=True
    )


def export_daily_rainfall(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export daily rainfall with free-text station metadata as CSV, and read it back."""
    rainfall_df = join_station_metadata(spark, source)
    folder = resolve_output_folder(spark, output, "daily_rainfall_csv")
    csv_export.write_csv(rainfall_df, folder)
    return csv_export.read_csv(spark, folder, rainfall_df.schema)


def export_wind_counts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export wind counts for all dates as CSV with a row index, and read them back."""
    indexed_df = ordering.with_row_index(wind_bin_counts(spark, source), *wind.ROSE_KEY)
    folder = resolve_output_folder(spark, output, "wind_counts_csv")
    csv_export.write_csv(indexed_df, folder, index="row_index")
    return csv_export.read_csv(spark, folder, indexed_df.schema)


# Columns and filters


def training_readings(spark: SparkSession, source: str) -> DataFrame:
    """Select the readings used to build the rain training set."""
    return read_observations(spark, source).select(
        "id", *OBSERVATION_KEY, *labels.TRAINING_READINGS
    )


def renamed_wind_readings(spark: SparkSession, source: str) -> DataFrame:
    """Select the wind readings and rename them to the wind rose's column names."""
    column_mapping = {
        "wind_direction_avg": "avg_wind_dir",
        "wind_gust_avg": "avg_wind_gust",
    }
    return (
        read_observations(spark, source)
        .select("id", *OBSERVATION_KEY, *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def observations_without_id(spark: SparkSession, source: str) -> DataFrame:
    """Return the observations without the database row id."""
    return read_observations(spark, source).drop("id")


def observation_points(spark: SparkSession, source: str) -> DataFrame:
    """Return each observation's rainfall total as a map point with the default size."""
    point_columns = ("latitude", "longitude", "precipitation_total")
    return _select_observation_columns(
        spark, source, *point_columns, point_size=F.lit(maps.POINT_SIZE)
    )


def filter_stations(spark: SparkSession, source: str) -> DataFrame:
    """Keep observations from stations in any station list."""
    listed_stations = maps.explode_station_lists(
        read_table(spark, source, "station_lists")
    )
    return filters.filter_by_stations(read_observations(spark, source), listed_stations)


def filter_qc_passed(spark: SparkSession, source: str) -> DataFrame:
    """Keep observations that passed the provider's quality check."""
    return filters.filter_valid_readings(read_observations(spark, source))


def filter_non_calm(spark: SparkSession, source: str) -> DataFrame:
    """Keep observations with a wind gust above zero."""
    return read_observations(spark, source, where=weather.is_windy())


def filter_time_range(
    spark: SparkSession,
    source: str,
    *,
    start: clock.LocalTime = STORM_START,
    end: clock.LocalTime = STORM_END,
) -> DataFrame:
    """Keep observations within an inclusive local time range."""
    return read_observations(spark, source).where(filters.in_time_range(start, end))


def filter_trailing_days(
    spark: SparkSession, source: str, *, days: int = temperature.LOOK_BACK_DAYS
) -> DataFrame:
    """Keep observations within ``days`` days of their station's latest date."""
    return filters.filter_lookback_rows(read_observations(spark, source), days)


def filter_label_on_date(
    spark: SparkSession,
    source: str,
    *,
    day: date = AUDIT_DAY,
    label: str = "rain_in_10_minutes",
    value: int = 1,
) -> DataFrame:
    """Filter the rain training set by date and label value."""
    training_df = labels.build_training_set(
        labels.filter_day_with_context(training_readings(spark, source), day)
    )
    return training_df.where((F.col("date") == day) & (F.col(label) == value))


# Joins


def join_latest_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each observation with its station's latest observation date."""
    return filters.with_latest_date(_select_observation_columns(spark, source))


def daily_low_ties(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows tied for each daily minimum, with their first and last timestamps."""
    ties = temperature.rows_at_daily_minimum(read_observations(spark, source))
    return ties.groupBy(*STATION_DAY, "measure", "min_value").agg(
        *alias_columns(
            ties="count(*)",
            first_time="min(obs_time_local)",
            last_time="max(obs_time_local)",
        )
    )


def join_station_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Join each station-day's rainfall with metadata from the stations table."""
    daily_df = rainfall.daily_rainfall(read_observations(spark, source))
    return enrich.with_station_details(daily_df, read_table(spark, source, "stations"))


def join_neighborhood(spark: SparkSession, source: str) -> DataFrame:
    """Join each station-day's rainfall with the station's curated neighborhood name."""
    daily_df = rainfall.daily_rainfall(read_observations(spark, source))
    return enrich.with_neighborhood(
        daily_df, read_table(spark, source, "neighborhood_names")
    )


def join_monthly_normals(spark: SparkSession, source: str) -> DataFrame:
    """Join each station-day's temperatures with the monthly normals."""
    daily_df = temperature.daily_range(read_observations(spark, source))
    return enrich.with_normals(daily_df, read_table(spark, source, "monthly_normals"))


# Aggregations


def daily_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the lows, means and highs for each station-day."""
    time_columns = (f"min_{measure}_obs_time" for measure in temperature.MEASURES)
    return temperature.daily_stats(read_observations(spark, source)).drop(*time_columns)


def time_of_daily_minimum(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest time that each of the three measures reached its station-day minimum."""
    time_columns = (f"min_{measure}_obs_time" for measure in temperature.MEASURES)
    return temperature.daily_stats(read_observations(spark, source)).select(
        *STATION_DAY, *time_columns
    )


def wind_bin_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the readings in each direction bin per neighborhood, for all dates."""
    neighborhoods = read_table(spark, source, "neighborhood_names")
    return wind.neighborhood_bin_counts(read_observations(spark, source), neighborhoods)


def daily_rainfall_total(spark: SparkSession, source: str) -> DataFrame:
    """Return each station-day's total rainfall and the timestamp of its last observation."""
    return _read_daily_extremes(spark, source, storms.TOTAL_RAINFALL)


def daily_max_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Return each station-day's maximum temperature and its timestamp."""
    return _read_daily_extremes(spark, source, "Maximum Temperature")


def daily_max_heat_index(spark: SparkSession, source: str) -> DataFrame:
    """Return each station-day's maximum heat index and its timestamp."""
    return _read_daily_extremes(spark, source, "Maximum Heat Index")


def daily_max_wind_speed(spark: SparkSession, source: str) -> DataFrame:
    """Return each station-day's maximum sustained wind speed and its timestamp."""
    return _read_daily_extremes(spark, source, "Maximum Wind Speed")


def daily_max_wind_gust(spark: SparkSession, source: str) -> DataFrame:
    """Return each station-day's maximum wind gust and its timestamp."""
    return _read_daily_extremes(spark, source, "Maximum Wind Gust")


def daily_max_solar_radiation(spark: SparkSession, source: str) -> DataFrame:
    """Return each station-day's maximum solar radiation and its timestamp."""
    return _read_daily_extremes(spark, source, "Maximum Solar Radiation")


def all_daily_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Return all seven daily extremes for each station-day in long format."""
    return _read_daily_extremes(
        spark, source, *storms.DASHBOARD_PARAMETERS, storms.MINIMUM_PRESSURE
    )


def station_records(
    spark: SparkSession, source: str, *, reading: str = "temperature_avg"
) -> DataFrame:
    """Return the full row with the maximum ``reading`` for each station."""
    return storms.row_at_maximum(
        read_observations(spark, source), ["station_id"], reading
    )


# Windows


def wind_counts_with_total(spark: SparkSession, source: str) -> DataFrame:
    """Return wind counts for all dates with their neighborhood's daily total."""
    return wind.with_total(wind_bin_counts(spark, source), wind.ROSE_KEY[:2])


def station_wind_rose(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily wind rose per station, for all dates."""
    counts = wind.station_bin_counts(read_observations(spark, source))
    return wind.with_frequency(counts, ["station_id", "obs_date_local"])


def previous_observation_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each observation with the timestamp of its station's previous observation."""
    return _select_with_targets(spark, source, "previous_obs_time_local")


def cadence_flag(
    spark: SparkSession,
    source: str,
    *,
    low: int = labels.CADENCE[0],
    high: int = labels.CADENCE[1],
) -> DataFrame:
    """Flag observations recorded ``low`` to ``high`` seconds after the previous one."""
    return _select_with_targets(
        spark, source, "is_5_minutes_interval", cadence=(low, high)
    )


def time_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the seconds between each observation and its station's previous one."""
    gap = clock.seconds_between("previous_obs_time_local", "obs_time_local")
    return _select_with_targets(spark, source, gap.alias("gap_seconds"))


def future_rain_rate(
    spark: SparkSession, source: str, *, steps: Sequence[int] = _STEPS
) -> DataFrame:
    """Return each observation with the rain rates ``steps`` rows ahead, used to derive its labels."""
    horizons = labels.steps_to_horizons(steps)
    return _select_with_targets(
        spark, source, *(f"target_rate_{m}" for m in horizons), horizons=horizons
    )


def rain_ahead_labels(
    spark: SparkSession,
    source: str,
    *,
    steps: Sequence[int] = _STEPS,
    threshold: float = weather.RAIN_RATE_THRESHOLD,
    low: int = labels.CADENCE[0],
    high: int = labels.CADENCE[1],
) -> DataFrame:
    """Compute each observation's future rain labels, valid after a gap of ``low`` to ``high`` seconds."""
    horizons = labels.steps_to_horizons(steps)
    columns = labels.label_columns(horizons, threshold)
    return _select_with_targets(
        spark, source, *columns, horizons=horizons, cadence=(low, high)
    )


# Sorting


def sort_by_time(spark: SparkSession, source: str) -> DataFrame:
    """Return all observation keys sorted by local time."""
    return _select_observation_columns(spark, source).orderBy("obs_time_local", "id")


def sorted_wind_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return wind counts sorted by neighborhood, date and bin, with nulls first."""
    return wind_bin_counts(spark, source).orderBy(*wind.ROSE_KEY)


def first_rows(spark: SparkSession, source: str, *, count: int = 10) -> DataFrame:
    """Return the ``count`` earliest observations with all columns."""
    return ordering.first_rows(
        read_observations(spark, source), count, "obs_time_local", "id"
    )


def last_rows(spark: SparkSession, source: str, *, count: int = 10) -> DataFrame:
    """Return the ``count`` latest observations with all columns."""
    return ordering.last_rows(
        read_observations(spark, source), count, "obs_time_local", "id"
    )


# Expressions


def local_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each observation's date in the station's local time."""
    return _select_observation_columns(spark, source, obs_date=clock.local_date())


def calendar_parts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each observation's date, month, day, hour and minute."""
    return _select_observation_columns(spark, source, **clock.calendar_parts())


def observation_minute(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each observation's timestamp from its calendar parts, truncating it to the minute."""
    minute = F.expr("make_timestamp_ntz(year(date), month, day, hour, minute, 0)")
    return calendar_parts(spark, source).select(
        "id", *OBSERVATION_KEY, minute.alias("obs_minute")
    )


def look_back_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the start dates of each station's temperature and wind lookback windows."""
    latest_date = clock.local_date(F.max("obs_time_local"))
    date_columns = alias_columns(
        latest_date=latest_date,
        temperature_from=F.date_sub(latest_date, temperature.LOOK_BACK_DAYS),
        wind_from=F.date_sub(latest_date, wind.LOOK_BACK_DAYS),
    )
    return read_observations(spark, source).groupBy("station_id").agg(*date_columns)


def direction_bin(
    spark: SparkSession, source: str, *, width: int = wind.BIN_WIDTH
) -> DataFrame:
    """Return each observation's wind direction bin."""
    bin_column = weather.direction_bin(width=width)
    return _select_observation_columns(
        spark, source, "wind_direction_avg", avg_wind_dir_bin=bin_column
    )


def compass_label(spark: SparkSession, source: str) -> DataFrame:
    """Return the compass point nearest to each observation's wind direction."""
    compass_point = weather.compass_label()
    return _select_observation_columns(
        spark, source, "wind_direction_avg", compass_point=compass_point
    )


def daily_pass_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of each station-day's rows that passed the quality check."""
    pass_rate = weather.rounded_percent(F.count_if(weather.qc_passed()), F.count("*"))
    return by_station_day(read_observations(spark, source)).agg(
        pass_rate.alias("percent_passed")
    )


def request_problems(spark: SparkSession, source: str) -> DataFrame:
    """Return each backfill request's first validation error, or null if it is valid."""
    requests = backfill.with_validation_error(
        read_table(spark, source, "backfill_requests")
    )
    return requests.select("request_id", "problem")


def poll_paths(spark: SparkSession, source: str) -> DataFrame:
    """Build the API polling path for each station list entry."""
    entries = maps.explode_station_lists(read_table(spark, source, "station_lists"))
    return entries.withColumn(
        "request_path", F.format_string(backfill.CURRENT_PATH, "station_id")
    )


def payload_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return each history payload's observation count, or the reason it has no observations."""
    parsed_df = payloads.parse(
        read_payloads(spark, source, "history_payloads"), HISTORY_FIELDS
    )
    return parsed_df.select(
        "payload_id",
        "reason",
        *alias_columns(observation_count="array_size(observations)"),
    )


def _select_observation_columns(
    spark: SparkSession, source: str, *columns: str, **added: Column
) -> DataFrame:
    return read_observations(spark, source).select(
        "id", *OBSERVATION_KEY, *columns, *alias_columns(**added)
    )


def _select_with_targets(
    spark: SparkSession, source: str, *columns: Column | str, **targets
) -> DataFrame:
    rates = _select_observation_columns(spark, source, "precipitation_rate")
    return labels.with_targets(rates, **targets).select(
        "id", *OBSERVATION_KEY, *columns
    )


def _read_daily_extremes(
    spark: SparkSession, source: str, *parameters: str
) -> DataFrame:
    return storms.daily_extremes(read_observations(spark, source), parameters)
