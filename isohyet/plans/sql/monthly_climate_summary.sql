SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS days_with_data,
       avg(low) AS mean_low, avg(high) AS mean_high, normal_min_temp, normal_max_temp,
       sum(rain) AS rainfall, count(*) FILTER (rain > 0) AS rain_days
FROM (
    SELECT station_id, obs_date, min(temperature_avg) AS low, max(temperature_avg) AS high,
           max(precipitation_total) AS rain
    FROM dated WHERE qc_status = 1 GROUP BY ALL
)
LEFT JOIN monthly_normals ON month_no = month(obs_date)
GROUP BY ALL
