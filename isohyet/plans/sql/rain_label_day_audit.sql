SELECT id, station_id, obs_time_local, previous_obs_time_local, precipitation_rate,
       target_time_10 AS target_time, target_rate_10 AS target_rate
FROM targeted WHERE obs_time_local::DATE = '2023-09-28' AND is_5_minutes_interval AND target_rate_10 >= 2.5
