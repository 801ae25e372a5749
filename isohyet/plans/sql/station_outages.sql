SELECT *, date_diff('second', last_seen, next_seen) AS gap_seconds,
       greatest(next_seen::DATE - last_seen::DATE - 1, 0)::INTEGER AS missed_days
FROM (
    SELECT station_id, obs_time_local AS last_seen,
           lead(obs_time_local) OVER (PARTITION BY station_id ORDER BY obs_time_local) AS next_seen
    FROM observations
) WHERE gap_seconds > 1800
