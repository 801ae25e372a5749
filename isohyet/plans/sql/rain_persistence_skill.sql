SELECT station_id, horizon_minutes,
       count(*) FILTER (precipitation_rate >= 2.5 AND target_rate >= 2.5) AS hits,
       count(*) FILTER (precipitation_rate < 2.5 AND target_rate >= 2.5) AS misses,
       count(*) FILTER (precipitation_rate >= 2.5 AND target_rate < 2.5) AS false_alarms,
       count(*) FILTER (precipitation_rate < 2.5 AND target_rate < 2.5) AS correct_negatives,
       hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM horizon_cases
WHERE is_5_minutes_interval AND precipitation_rate IS NOT NULL AND target_rate IS NOT NULL
GROUP BY 1, 2
