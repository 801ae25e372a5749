WITH kept AS (
    SELECT * FROM observations WHERE temperature_avg IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY station_id, obs_time_local)
)
SELECT id, station_id, obs_time_local, qc_status, temperature_avg,
       median(temperature_avg) OVER w AS local_median
FROM kept
WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER w = 7 AND epoch(max(obs_time_local) OVER w - min(obs_time_local) OVER w) <= 3600
    AND round(abs(temperature_avg - local_median), 2) > 5
