SELECT id, station_id, obs_time_local, target_rate_10, target_rate_20, target_rate_30 FROM targeted
