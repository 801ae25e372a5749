SELECT storm_id, storm_name, station_id, round(sum(rainfall), 2) AS total_rainfall, count(*) AS days_with_data,
       first(obs_date ORDER BY rainfall DESC, obs_date) AS wettest_date, max(rainfall) AS wettest_rainfall
FROM (
    SELECT storm_id, storm_name, station_id, obs_time_local::DATE AS obs_date, round(sum(amount), 2) AS rainfall
    FROM rain_increments
    JOIN storm_periods ON obs_time_local >= start_local AND (end_local IS NULL OR obs_time_local <= end_local)
    GROUP BY ALL
) GROUP BY ALL
