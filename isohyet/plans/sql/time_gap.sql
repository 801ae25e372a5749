SELECT id, station_id, obs_time_local,
       date_diff('second', previous_obs_time_local, obs_time_local) AS gap_seconds FROM targeted
