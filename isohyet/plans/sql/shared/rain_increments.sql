SELECT *, if(previous_total <= precipitation_total, precipitation_total - previous_total, precipitation_total)
           AS amount
FROM (
    SELECT *, lag(precipitation_total) OVER (
        PARTITION BY station_id, obs_time_local::DATE ORDER BY obs_time_local) AS previous_total
    FROM (
        SELECT station_id, obs_time_local, arg_max(precipitation_total, id) AS precipitation_total
        FROM observations WHERE precipitation_total IS NOT NULL GROUP BY ALL
    )
)
