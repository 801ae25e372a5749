SELECT station_id, obs_date, min_temp_obs_time, min_heat_index_obs_time, min_wind_chill_obs_time
FROM daily_summaries
