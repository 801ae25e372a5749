WITH kept AS (
    SELECT * FROM observations WHERE temperature_avg IS NOT NULL AND humidity_avg IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY station_id, obs_time_local)
), marked AS (
    SELECT *, (temperature_avg = lag(temperature_avg) OVER w AND humidity_avg = lag(humidity_avg) OVER w
               AND epoch(obs_time_local - lag(obs_time_local) OVER w) <= 1800) IS NOT TRUE AS opens
    FROM kept WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local)
)
SELECT station_id, start_time, max(obs_time_local) AS end_time, temperature_avg, humidity_avg,
       count(*) AS readings, count(*) FILTER (qc_status = 1) AS qc_passed
FROM (
    SELECT *, max(obs_time_local)
               FILTER (opens) OVER (PARTITION BY station_id ORDER BY obs_time_local) AS start_time
    FROM marked
)
GROUP BY station_id, start_time, temperature_avg, humidity_avg
HAVING epoch(end_time - start_time) >= 7200
