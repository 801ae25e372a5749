SELECT id, measure, station_id, obs_date, obs_time_local, qc_status, reading AS min_value
FROM dated UNPIVOT (reading FOR measure IN (temperature_avg, heat_index_avg, wind_chill_avg))
QUALIFY reading = min(reading) FILTER (qc_status = 1) OVER (PARTITION BY station_id, obs_date, measure)
