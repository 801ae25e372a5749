SELECT id, station_id, obs_time_local, "date", "month", "day", "hour", "minute" FROM labelled
