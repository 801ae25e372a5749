SELECT station_id, duration_minutes, max(depth) AS peak_rainfall,
       first(obs_time_local ORDER BY depth DESC, obs_time_local) AS end_time
FROM (
    SELECT *, round(sum(amount) OVER (
        PARTITION BY station_id, duration_minutes ORDER BY epoch(obs_time_local)
        RANGE (duration_minutes * 60 - 1) PRECEDING), 2) AS depth
    FROM (SELECT *, unnest([60, 180, 1440]) AS duration_minutes FROM rain_increments)
) GROUP BY ALL
