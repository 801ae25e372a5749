SELECT id, station_id, obs_time_local, obs_date FROM dated
