-- The lines of the CSV files that have as many fields as their header, and a key.
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM observation_files
), numbered AS (
    SELECT file_id, string_split(lines[1], ',') AS header,
           generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS fields
    FROM files
)
SELECT
    file_id, line_no,
    nullif(fields[list_position(header, 'station_id')], '') AS station_id,
    try_strptime(regexp_extract(fields[list_position(header, 'obs_time_utc')],
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                 '%Y-%m-%dT%H:%M:%SZ') AS obs_time_utc,
    try_strptime(regexp_extract(fields[list_position(header, 'obs_time_local')],
        '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                 '%Y-%m-%d %H:%M:%S') AS obs_time_local,
    nullif(try_cast(fields[list_position(header, 'latitude')] AS DOUBLE), 'NaN') AS latitude,
    nullif(try_cast(fields[list_position(header, 'longitude')] AS DOUBLE), 'NaN') AS longitude,
    nullif(try_cast(fields[list_position(header, 'solar_radiation_high')] AS DOUBLE), 'NaN')
        AS solar_radiation_high,
    nullif(try_cast(fields[list_position(header, 'uv_high')] AS DOUBLE), 'NaN') AS uv_high,
    nullif(try_cast(fields[list_position(header, 'wind_direction_avg')] AS DOUBLE), 'NaN')
        AS wind_direction_avg,
    nullif(try_cast(fields[list_position(header, 'humidity_high')] AS DOUBLE), 'NaN') AS humidity_high,
    nullif(try_cast(fields[list_position(header, 'humidity_low')] AS DOUBLE), 'NaN') AS humidity_low,
    nullif(try_cast(fields[list_position(header, 'humidity_avg')] AS DOUBLE), 'NaN') AS humidity_avg,
    try_cast(regexp_extract(fields[list_position(header, 'qc_status')], '^(-?\d+)(\.0*)?$', 1) AS INTEGER)
        AS qc_status,
    nullif(try_cast(fields[list_position(header, 'temperature_high')] AS DOUBLE), 'NaN') AS temperature_high,
    nullif(try_cast(fields[list_position(header, 'temperature_low')] AS DOUBLE), 'NaN') AS temperature_low,
    nullif(try_cast(fields[list_position(header, 'temperature_avg')] AS DOUBLE), 'NaN') AS temperature_avg,
    nullif(try_cast(fields[list_position(header, 'wind_speed_high')] AS DOUBLE), 'NaN') AS wind_speed_high,
    nullif(try_cast(fields[list_position(header, 'wind_speed_low')] AS DOUBLE), 'NaN') AS wind_speed_low,
    nullif(try_cast(fields[list_position(header, 'wind_speed_avg')] AS DOUBLE), 'NaN') AS wind_speed_avg,
    nullif(try_cast(fields[list_position(header, 'wind_gust_high')] AS DOUBLE), 'NaN') AS wind_gust_high,
    nullif(try_cast(fields[list_position(header, 'wind_gust_low')] AS DOUBLE), 'NaN') AS wind_gust_low,
    nullif(try_cast(fields[list_position(header, 'wind_gust_avg')] AS DOUBLE), 'NaN') AS wind_gust_avg,
    nullif(try_cast(fields[list_position(header, 'dew_point_high')] AS DOUBLE), 'NaN') AS dew_point_high,
    nullif(try_cast(fields[list_position(header, 'dew_point_low')] AS DOUBLE), 'NaN') AS dew_point_low,
    nullif(try_cast(fields[list_position(header, 'dew_point_avg')] AS DOUBLE), 'NaN') AS dew_point_avg,
    nullif(try_cast(fields[list_position(header, 'wind_chill_high')] AS DOUBLE), 'NaN') AS wind_chill_high,
    nullif(try_cast(fields[list_position(header, 'wind_chill_low')] AS DOUBLE), 'NaN') AS wind_chill_low,
    nullif(try_cast(fields[list_position(header, 'wind_chill_avg')] AS DOUBLE), 'NaN') AS wind_chill_avg,
    nullif(try_cast(fields[list_position(header, 'heat_index_high')] AS DOUBLE), 'NaN') AS heat_index_high,
    nullif(try_cast(fields[list_position(header, 'heat_index_low')] AS DOUBLE), 'NaN') AS heat_index_low,
    nullif(try_cast(fields[list_position(header, 'heat_index_avg')] AS DOUBLE), 'NaN') AS heat_index_avg,
    nullif(try_cast(fields[list_position(header, 'pressure_max')] AS DOUBLE), 'NaN') AS pressure_max,
    nullif(try_cast(fields[list_position(header, 'pressure_min')] AS DOUBLE), 'NaN') AS pressure_min,
    nullif(try_cast(fields[list_position(header, 'pressure_trend')] AS DOUBLE), 'NaN') AS pressure_trend,
    nullif(try_cast(fields[list_position(header, 'precipitation_rate')] AS DOUBLE), 'NaN')
        AS precipitation_rate,
    nullif(try_cast(fields[list_position(header, 'precipitation_total')] AS DOUBLE), 'NaN')
        AS precipitation_total
FROM numbered
WHERE line_no > 1 AND len(fields) = len(header) AND station_id IS NOT NULL AND obs_time_local IS NOT NULL
