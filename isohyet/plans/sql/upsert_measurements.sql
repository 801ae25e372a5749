SELECT * EXCLUDE (id, payload_id, fetched_at, obs_position),
       CASE WHEN payload_id IS NULL THEN 'kept'
            WHEN count(id) OVER (PARTITION BY station_id, obs_time_local) > 0 THEN 'replaced'
            ELSE 'inserted' END AS "action"
FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM history_rows)
WHERE station_id IS NOT NULL AND obs_time_local IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_time_local
    ORDER BY fetched_at DESC NULLS LAST, payload_id DESC, obs_position DESC, id DESC) = 1
