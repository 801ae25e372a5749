SELECT id, station_id, obs_time_local FROM observations ORDER BY obs_time_local, id
