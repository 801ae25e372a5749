-- The typed elements of good history payloads. JSON text keeps its quotes, so it isn't a number.
SELECT
    payload_id, fetched_at, obs_position,
    if(json_type(element, '$.stationID') = 'VARCHAR', element ->> '$.stationID', NULL) AS station_id,
    try_strptime(regexp_extract(element ->> '$.obsTimeUtc', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                 '%Y-%m-%dT%H:%M:%SZ') AS obs_time_utc,
    try_strptime(regexp_extract(element ->> '$.obsTimeLocal', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                 '%Y-%m-%d %H:%M:%S') AS obs_time_local,
    try_cast((element -> '$.lat')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((element -> '$.lon')::VARCHAR AS DOUBLE) AS longitude,
    try_cast((element -> '$.solarRadiationHigh')::VARCHAR AS DOUBLE) AS solar_radiation_high,
    try_cast((element -> '$.uvHigh')::VARCHAR AS DOUBLE) AS uv_high,
    try_cast((element -> '$.winddirAvg')::VARCHAR AS DOUBLE) AS wind_direction_avg,
    try_cast((element -> '$.humidityHigh')::VARCHAR AS DOUBLE) AS humidity_high,
    try_cast((element -> '$.humidityLow')::VARCHAR AS DOUBLE) AS humidity_low,
    try_cast((element -> '$.humidityAvg')::VARCHAR AS DOUBLE) AS humidity_avg,
    try_cast(regexp_extract((element -> '$.qcStatus')::VARCHAR, '^(-?\d+)(\.0*)?$', 1) AS INTEGER) AS qc_status,
    try_cast((element -> '$.metric.tempHigh')::VARCHAR AS DOUBLE) AS temperature_high,
    try_cast((element -> '$.metric.tempLow')::VARCHAR AS DOUBLE) AS temperature_low,
    try_cast((element -> '$.metric.tempAvg')::VARCHAR AS DOUBLE) AS temperature_avg,
    try_cast((element -> '$.metric.windspeedHigh')::VARCHAR AS DOUBLE) AS wind_speed_high,
    try_cast((element -> '$.metric.windspeedLow')::VARCHAR AS DOUBLE) AS wind_speed_low,
    try_cast((element -> '$.metric.windspeedAvg')::VARCHAR AS DOUBLE) AS wind_speed_avg,
    try_cast((element -> '$.metric.windgustHigh')::VARCHAR AS DOUBLE) AS wind_gust_high,
    try_cast((element -> '$.metric.windgustLow')::VARCHAR AS DOUBLE) AS wind_gust_low,
    try_cast((element -> '$.metric.windgustAvg')::VARCHAR AS DOUBLE) AS wind_gust_avg,
    try_cast((element -> '$.metric.dewptHigh')::VARCHAR AS DOUBLE) AS dew_point_high,
    try_cast((element -> '$.metric.dewptLow')::VARCHAR AS DOUBLE) AS dew_point_low,
    try_cast((element -> '$.metric.dewptAvg')::VARCHAR AS DOUBLE) AS dew_point_avg,
    try_cast((element -> '$.metric.windchillHigh')::VARCHAR AS DOUBLE) AS wind_chill_high,
    try_cast((element -> '$.metric.windchillLow')::VARCHAR AS DOUBLE) AS wind_chill_low,
    try_cast((element -> '$.metric.windchillAvg')::VARCHAR AS DOUBLE) AS wind_chill_avg,
    try_cast((element -> '$.metric.heatindexHigh')::VARCHAR AS DOUBLE) AS heat_index_high,
    try_cast((element -> '$.metric.heatindexLow')::VARCHAR AS DOUBLE) AS heat_index_low,
    try_cast((element -> '$.metric.heatindexAvg')::VARCHAR AS DOUBLE) AS heat_index_avg,
    try_cast((element -> '$.metric.pressureMax')::VARCHAR AS DOUBLE) AS pressure_max,
    try_cast((element -> '$.metric.pressureMin')::VARCHAR AS DOUBLE) AS pressure_min,
    try_cast((element -> '$.metric.pressureTrend')::VARCHAR AS DOUBLE) AS pressure_trend,
    try_cast((element -> '$.metric.precipRate')::VARCHAR AS DOUBLE) AS precipitation_rate,
    try_cast((element -> '$.metric.precipTotal')::VARCHAR AS DOUBLE) AS precipitation_total
FROM elements
WHERE source = 'history'
