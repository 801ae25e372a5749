SELECT id, station_id, obs_time_local, wind_direction_avg,
       trunc(wind_direction_avg / 10)::BIGINT * 10 AS avg_wind_dir_bin
FROM observations
