SELECT payload_id, obs_position, c.station_id, c.obs_time_local, c.precipitation_rate AS reported_rate,
       count(o.id) AS matches, bool_or(o.precipitation_rate >= 2.5) AS confirmed
FROM current_rows c
LEFT JOIN observations o ON o.station_id = c.station_id AND o.qc_status = 1 AND o.precipitation_rate IS NOT NULL
    AND o.obs_time_local BETWEEN c.obs_time_local - INTERVAL 5 MINUTE AND c.obs_time_local + INTERVAL 5 MINUTE
WHERE c.station_id IS NOT NULL AND c.obs_time_local IS NOT NULL AND c.precipitation_rate >= 2.5
GROUP BY ALL
