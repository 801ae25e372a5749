SELECT station_id, cleaned_neighborhood, obs_date AS obs_date_local, age,
       trunc(wind_direction_avg / 10)::BIGINT * 10 AS avg_wind_dir_bin
FROM dated LEFT JOIN neighborhood_names USING (station_id)
WHERE qc_status = 1 AND wind_gust_avg > 0
