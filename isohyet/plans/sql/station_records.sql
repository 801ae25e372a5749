SELECT * FROM observations WHERE temperature_avg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY temperature_avg DESC, obs_time_local, id) = 1
