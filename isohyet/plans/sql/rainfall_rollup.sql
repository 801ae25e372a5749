SELECT month_start, "level", if("level" = 'network', NULL, country) AS country,
       if("level" = 'neighborhood', cleaned_neighborhood, NULL) AS cleaned_neighborhood,
       count(DISTINCT station_id) AS station_count, count(*) AS station_days,
       avg(rainfall) AS avg_daily_rain, max(rainfall) AS max_daily_rain
FROM (
    SELECT *, date_trunc('month', obs_date)::DATE AS month_start,
           unnest(['neighborhood', 'country', 'network']) AS "level"
    FROM daily_rain
    LEFT JOIN (SELECT station_id, min(country) AS country FROM stations GROUP BY ALL) USING (station_id)
    LEFT JOIN neighborhood_names USING (station_id)
) GROUP BY 1, 2, 3, 4
