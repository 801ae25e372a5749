WITH warm AS (
    SELECT station_id, obs_date, max_temp,
           lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) IS DISTINCT FROM obs_date - 1 AS opens
    FROM daily_temperatures JOIN monthly_normals ON month_no = month(obs_date)
    WHERE max_temp > normal_max_temp
)
SELECT station_id, start_date, max(obs_date) AS end_date, count(*)::INTEGER AS day_count,
       max(max_temp) AS peak_temp, first(obs_date ORDER BY max_temp DESC, obs_date) AS peak_date
FROM (
    SELECT *, max(obs_date) FILTER (opens) OVER (PARTITION BY station_id ORDER BY obs_date) AS start_date
    FROM warm
)
GROUP BY ALL HAVING count(*) >= 3
