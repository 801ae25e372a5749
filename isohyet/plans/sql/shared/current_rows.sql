-- The typed elements of good current payloads. JSON text keeps its quotes, so it isn't a number.
SELECT
    payload_id, fetched_at, obs_position,
    if(json_type(element, '$.stationID') = 'VARCHAR', element ->> '$.stationID', NULL) AS station_id,
    try_strptime(regexp_extract(element ->> '$.obsTimeUtc', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                 '%Y-%m-%dT%H:%M:%SZ') AS obs_time_utc,
    try_strptime(regexp_extract(element ->> '$.obsTimeLocal', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                 '%Y-%m-%d %H:%M:%S') AS obs_time_local,
    if(json_type(element, '$.neighborhood') = 'VARCHAR', element ->> '$.neighborhood', NULL) AS neighborhood,
    if(json_type(element, '$.country') = 'VARCHAR', element ->> '$.country', NULL) AS country,
    try_cast((element -> '$.lat')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((element -> '$.lon')::VARCHAR AS DOUBLE) AS longitude,
    try_cast((element -> '$.solarRadiation')::VARCHAR AS DOUBLE) AS solar_radiation,
    try_cast((element -> '$.uv')::VARCHAR AS DOUBLE) AS uv,
    try_cast((element -> '$.winddir')::VARCHAR AS DOUBLE) AS wind_direction,
    try_cast((element -> '$.humidity')::VARCHAR AS DOUBLE) AS humidity,
    try_cast(regexp_extract((element -> '$.qcStatus')::VARCHAR, '^(-?\d+)(\.0*)?$', 1) AS INTEGER) AS qc_status,
    try_cast((element -> '$.metric.temp')::VARCHAR AS DOUBLE) AS temperature,
    try_cast((element -> '$.metric.heatIndex')::VARCHAR AS DOUBLE) AS heat_index,
    try_cast((element -> '$.metric.dewpt')::VARCHAR AS DOUBLE) AS dew_point,
    try_cast((element -> '$.metric.windChill')::VARCHAR AS DOUBLE) AS wind_chill,
    try_cast((element -> '$.metric.windSpeed')::VARCHAR AS DOUBLE) AS wind_speed,
    try_cast((element -> '$.metric.windGust')::VARCHAR AS DOUBLE) AS wind_gust,
    try_cast((element -> '$.metric.pressure')::VARCHAR AS DOUBLE) AS pressure,
    try_cast((element -> '$.metric.precipRate')::VARCHAR AS DOUBLE) AS precipitation_rate,
    try_cast((element -> '$.metric.precipTotal')::VARCHAR AS DOUBLE) AS precipitation_total
FROM elements
WHERE source = 'current'
