SELECT payload_id, obs_position, c.station_id, c.obs_time_local, c.precipitation_total AS snapshot_total,
       o.id AS measurement_id, o.precipitation_total AS stored_total,
       date_diff('second', o.obs_time_local, c.obs_time_local) AS age_seconds
FROM current_rows c
LEFT JOIN observations o ON o.station_id = c.station_id AND o.precipitation_total IS NOT NULL
    AND o.obs_time_local BETWEEN c.obs_time_local - INTERVAL 10 MINUTE AND c.obs_time_local
WHERE c.station_id IS NOT NULL AND c.obs_time_local IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload_id, obs_position ORDER BY o.obs_time_local DESC, o.id DESC) = 1
