WITH RECURSIVE passes AS (
    SELECT station_id, date_trunc('month', obs_time_local)::DATE AS month_start, temperature_avg AS t, 0 AS pass
    FROM observations WHERE temperature_avg IS NOT NULL
    UNION ALL
    SELECT station_id, month_start, t, pass + 1
    FROM (
        SELECT *, abs(t - avg(t) OVER w) > 3 * stddev_pop(t) OVER w + 1e-6 AS outlier
        FROM passes WINDOW w AS (PARTITION BY station_id, month_start)
    )
    QUALIFY NOT outlier AND bool_or(outlier) OVER (PARTITION BY station_id, month_start)
)
SELECT station_id, month_start, max(count(*)) OVER w AS readings, count(*) AS kept, pass AS rounds,
       avg(t) AS avg_temp, min(t) AS min_temp, max(t) AS max_temp
FROM passes GROUP BY station_id, month_start, pass
WINDOW w AS (PARTITION BY station_id, month_start)
QUALIFY pass = max(pass) OVER w
