WITH wet AS (
    SELECT *, coalesce(epoch(obs_time_local - lag(obs_time_local) OVER w) > 1800, true) AS opens
    FROM observations WHERE precipitation_rate >= 2.5
    WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local, id)
), spells AS (
    SELECT station_id, start_time, max(obs_time_local) AS end_time, count(*) AS wet_readings,
           max(precipitation_rate) AS peak_rate,
           first(obs_time_local ORDER BY precipitation_rate DESC, obs_time_local) AS peak_time
    FROM (
        SELECT *, max(obs_time_local)
                   FILTER (opens) OVER (PARTITION BY station_id ORDER BY obs_time_local) AS start_time
        FROM wet
    )
    GROUP BY ALL
)
SELECT *, date_diff('second', lag(end_time) OVER (PARTITION BY station_id ORDER BY start_time), start_time)
           AS seconds_since_previous
FROM spells
