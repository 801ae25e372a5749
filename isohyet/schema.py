"""Input table schemas and mappings from payload fields to columns."""

from __future__ import annotations

from collections.abc import Iterable

# Maps history payload fields to measurement columns.
HISTORY_FIELDS = {
    "stationID": "station_id",
    "obsTimeUtc": "obs_time_utc",
    "obsTimeLocal": "obs_time_local",
    "lat": "latitude",
    "lon": "longitude",
    "solarRadiationHigh": "solar_radiation_high",
    "uvHigh": "uv_high",
    "winddirAvg": "wind_direction_avg",
    "humidityHigh": "humidity_high",
    "humidityLow": "humidity_low",
    "humidityAvg": "humidity_avg",
    "qcStatus": "qc_status",
    "metric.tempHigh": "temperature_high",
    "metric.tempLow": "temperature_low",
    "metric.tempAvg": "temperature_avg",
    "metric.windspeedHigh": "wind_speed_high",
    "metric.windspeedLow": "wind_speed_low",
    "metric.windspeedAvg": "wind_speed_avg",
    "metric.windgustHigh": "wind_gust_high",
    "metric.windgustLow": "wind_gust_low",
    "metric.windgustAvg": "wind_gust_avg",
    "metric.dewptHigh": "dew_point_high",
    "metric.dewptLow": "dew_point_low",
    "metric.dewptAvg": "dew_point_avg",
    "metric.windchillHigh": "wind_chill_high",
    "metric.windchillLow": "wind_chill_low",
    "metric.windchillAvg": "wind_chill_avg",
    "metric.heatindexHigh": "heat_index_high",
    "metric.heatindexLow": "heat_index_low",
    "metric.heatindexAvg": "heat_index_avg",
    "metric.pressureMax": "pressure_max",
    "metric.pressureMin": "pressure_min",
    "metric.pressureTrend": "pressure_trend",
    "metric.precipRate": "precipitation_rate",
    "metric.precipTotal": "precipitation_total",
}

# Maps current-conditions payload fields to columns.
CURRENT_FIELDS = {
    "stationID": "station_id",
    "obsTimeUtc": "obs_time_utc",
    "obsTimeLocal": "obs_time_local",
    "neighborhood": "neighborhood",
    "country": "country",
    "lat": "latitude",
    "lon": "longitude",
    "solarRadiation": "solar_radiation",
    "uv": "uv",
    "winddir": "wind_direction",
    "humidity": "humidity",
    "qcStatus": "qc_status",
    "metric.temp": "temperature",
    "metric.heatIndex": "heat_index",
    "metric.dewpt": "dew_point",
    "metric.windChill": "wind_chill",
    "metric.windSpeed": "wind_speed",
    "metric.windGust": "wind_gust",
    "metric.pressure": "pressure",
    "metric.precipRate": "precipitation_rate",
    "metric.precipTotal": "precipitation_total",
}

_NON_READING_TYPES = {
    "station_id": "string",
    "neighborhood": "string",
    "country": "string",
    "obs_time_utc": "timestamp",
    "obs_time_local": "timestamp_ntz",
    "qc_status": "int",
}


def column_type(column: str) -> str:
    """Return the SQL type of an observation column. All readings are doubles."""
    return _NON_READING_TYPES.get(column, "double")


def fields_for(fields: dict[str, str], columns: Iterable[str]) -> dict[str, str]:
    """Return the subset of a field mapping that targets ``columns``, in the given column order."""
    column_to_field = {column: field for field, column in fields.items()}
    return {column_to_field[column]: column for column in columns}


OBSERVATION_COLUMNS = tuple(HISTORY_FIELDS.values())
READINGS = tuple(name for name in OBSERVATION_COLUMNS if column_type(name) == "double")
OBSERVATION_SCHEMA = ", ".join(
    f"{name} {column_type(name)}" for name in OBSERVATION_COLUMNS
)

TABLE_SCHEMAS = {
    "measurements": f"id bigint, {OBSERVATION_SCHEMA}",
    "history_payloads": (
        "payload_id bigint, station_id string, date_key string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "current_payloads": (
        "payload_id bigint, station_id string, fetched_at timestamp, http_status int, body string"
    ),
    "observation_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "backfill_requests": "request_id bigint, station_id string, start_date string, end_date string",
    "station_lists": "list_id bigint, station_ids string",
    "stations": (
        "station_id string, neighborhood string, country string, latitude double, longitude double"
    ),
    "neighborhood_names": "station_id string, cleaned_neighborhood string",
    "monthly_normals": (
        "month_no bigint, normal_min_temp double, normal_max_temp double, normal_avg_temp double"
    ),
    "storm_periods": (
        "storm_id bigint, storm_name string, start_local timestamp_ntz, end_local timestamp_ntz"
    ),
}
