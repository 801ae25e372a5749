SELECT row_number() OVER (
    ORDER BY cleaned_neighborhood NULLS FIRST, obs_date_local, avg_wind_dir_bin NULLS FIRST) - 1 AS row_index, *
FROM wind_counts
