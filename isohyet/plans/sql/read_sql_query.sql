SELECT station_id, obs_date AS obs_date_local, obs_time_local, wind_direction_avg AS avg_wind_dir,
       wind_gust_avg AS avg_wind_gust
FROM dated WHERE qc_status = 1 AND wind_gust_avg > 0 AND age <= 56
