SELECT station_id, horizon_minutes,
       count(*) FILTER (target_rate >= 2.5 AND is_5_minutes_interval) AS positives,
       count(*) FILTER (target_rate >= 2.5 AND NOT is_5_minutes_interval) AS doubtful,
       count(*) FILTER (coalesce(target_rate, 0) < 2.5 OR is_5_minutes_interval IS NULL) AS negatives,
       count(*) FILTER (target_time IS NULL) AS no_target,
       count(*) FILTER (abs(epoch(target_time - obs_time_local) - 60 * horizon_minutes) > 60) AS off_horizon
FROM horizon_cases GROUP BY ALL
