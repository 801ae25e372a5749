SELECT id, station_id, obs_time_local, previous_obs_time_local FROM targeted
