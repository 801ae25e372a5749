SELECT source, payload_id, obs_position, station_id, obs_time_local, qc_status, precipitation_rate,
       precipitation_total, temperature_avg, temperature, neighborhood
FROM (
    SELECT 'history' AS source, * FROM history_rows
    UNION ALL BY NAME
    SELECT 'current' AS source, * FROM current_rows
)
