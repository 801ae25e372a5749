WITH marked AS (
    SELECT *, coalesce(epoch(obs_time_local - lag(obs_time_local) OVER w) >= 900, true) AS opens
    FROM observations WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local, id)
)
SELECT station_id, start_time, max(obs_time_local) AS end_time, count(*) AS readings,
       count(*) FILTER (qc_status = 1) AS qc_passed
FROM (
    SELECT *, max(obs_time_local)
               FILTER (opens) OVER (PARTITION BY station_id ORDER BY obs_time_local) AS start_time
    FROM marked
)
GROUP BY ALL
