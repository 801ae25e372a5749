WITH kept AS (
    SELECT * FROM observations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY station_id, obs_time_local)
), marked AS (
    SELECT *, (latitude = lag(latitude) OVER w AND longitude = lag(longitude) OVER w) IS NOT TRUE AS opens
    FROM kept WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local)
)
SELECT station_id, "version", latitude, longitude, min(obs_time_local) AS valid_from,
       lead(min(obs_time_local)) OVER (PARTITION BY station_id ORDER BY "version") AS valid_to,
       count(*) AS readings
FROM (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY obs_time_local))::INTEGER
               AS "version"
    FROM marked
)
GROUP BY 1, 2, 3, 4
