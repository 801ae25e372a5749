SELECT * FROM wind_counts ORDER BY cleaned_neighborhood NULLS FIRST, obs_date_local,
       avg_wind_dir_bin NULLS FIRST
