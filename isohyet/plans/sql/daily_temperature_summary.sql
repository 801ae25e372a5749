SELECT station_id, neighborhood, country, latitude, longitude, obs_date, min_temp, min_temp_obs_time,
       min_heat_index, min_heat_index_obs_time, min_wind_chill, min_wind_chill_obs_time, avg_temp,
       avg_heat_index, avg_wind_dir, max_temp, max_heat_index, max_wind_chill, cleaned_neighborhood,
       normal_min_temp, normal_max_temp, normal_avg_temp
FROM daily_summaries
LEFT JOIN (SELECT DISTINCT * FROM stations) USING (station_id)
LEFT JOIN neighborhood_names USING (station_id)
LEFT JOIN monthly_normals ON month_no = month(obs_date)
WHERE age <= 28
