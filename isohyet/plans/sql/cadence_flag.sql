SELECT id, station_id, obs_time_local, is_5_minutes_interval FROM targeted
