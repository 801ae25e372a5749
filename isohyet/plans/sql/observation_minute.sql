SELECT id, station_id, obs_time_local, date_trunc('minute', obs_time_local) AS obs_minute FROM observations
