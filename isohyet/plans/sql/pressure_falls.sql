SELECT station_id, obs_date, max(fall) AS max_fall,
       first(obs_time_local ORDER BY fall DESC, obs_time_local) AS fall_time
FROM (
    SELECT *, round(max(pressure_min) OVER (
        PARTITION BY station_id ORDER BY obs_time_local RANGE INTERVAL 3 HOUR PRECEDING) - pressure_min, 2)
            AS fall
    FROM dated WHERE qc_status = 1 AND pressure_min > 0
) GROUP BY ALL
