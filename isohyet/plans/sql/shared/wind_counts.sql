SELECT cleaned_neighborhood, obs_date_local, avg_wind_dir_bin, count(*) AS occurrence
FROM wind_readings GROUP BY ALL
