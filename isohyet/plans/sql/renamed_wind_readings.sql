SELECT id, station_id, obs_time_local, wind_direction_avg AS avg_wind_dir, wind_gust_avg AS avg_wind_gust
FROM observations
