SELECT report, count(id) AS selected_rows, count(DISTINCT station_id) AS station_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (VALUES ('daily_temperature_summary'), ('wind_rose'), ('storm_daily_extremes'),
    ('rain_training_set')) r(report)
LEFT JOIN dated ON CASE report
    WHEN 'daily_temperature_summary' THEN qc_status = 1 AND age <= 28
    WHEN 'wind_rose' THEN qc_status = 1 AND wind_gust_avg > 0 AND age <= 56
    WHEN 'storm_daily_extremes' THEN obs_time_local BETWEEN '2023-07-22 00:00:00' AND '2023-08-03 23:59:59'
    ELSE true END
GROUP BY report
