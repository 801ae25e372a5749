SELECT DISTINCT station_id, obs_time_local AS onset
FROM observations o
WHERE precipitation_rate >= 2.5 AND NOT EXISTS (
    SELECT 1 FROM observations e
    WHERE e.station_id = o.station_id AND e.precipitation_rate >= 2.5
      AND e.obs_time_local < o.obs_time_local AND e.obs_time_local >= o.obs_time_local - INTERVAL 60 MINUTE
)
