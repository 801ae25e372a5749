WITH RECURSIVE wet AS (
    SELECT station_id, obs_time_local, id, precipitation_rate,
           count(*) OVER (PARTITION BY station_id) AS wet_rows,
           row_number() OVER (PARTITION BY station_id ORDER BY obs_time_local, id) AS place
    FROM observations WHERE qc_status = 1 AND precipitation_rate >= 2.5
), raised AS (
    SELECT station_id, place, obs_time_local AS alert_time FROM wet WHERE place = 1
    UNION ALL
    SELECT station_id, min(wet.place), min(obs_time_local) FROM raised JOIN wet USING (station_id)
    WHERE obs_time_local >= alert_time + INTERVAL 60 MINUTE GROUP BY station_id
)
SELECT station_id, alert_time, id, precipitation_rate,
       coalesce(lead(place) OVER (PARTITION BY station_id ORDER BY place), wet_rows + 1) - place - 1
           AS suppressed
FROM raised JOIN wet USING (station_id, place)
