SELECT id, station_id, obs_time_local, rain_in_10_minutes, rain_in_20_minutes, rain_in_30_minutes FROM labelled
