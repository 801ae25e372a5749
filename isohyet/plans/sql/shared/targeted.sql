-- Observations with their cadence flag and the rows 2, 4 and 6 places later.
SELECT *, lag(obs_time_local) OVER w AS previous_obs_time_local,
       epoch(obs_time_local - lag(obs_time_local) OVER w) BETWEEN 240 AND 300 AS is_5_minutes_interval,
       lead(obs_time_local, 2) OVER w AS target_time_10, lead(precipitation_rate, 2) OVER w AS target_rate_10,
       lead(obs_time_local, 4) OVER w AS target_time_20, lead(precipitation_rate, 4) OVER w AS target_rate_20,
       lead(obs_time_local, 6) OVER w AS target_time_30, lead(precipitation_rate, 6) OVER w AS target_rate_30
FROM observations
WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local, id)
