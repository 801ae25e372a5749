WITH timed AS (
    SELECT id, station_id, obs_time_local, qc_status, temperature_avg
    FROM cleaned WHERE obs_time_local IS NOT NULL
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY obs_time_local, id))::INTEGER AS "position",
       * EXCLUDE (side)
FROM (
    (SELECT 'first' AS side, * FROM timed ORDER BY obs_time_local, id LIMIT 10)
    UNION ALL
    (SELECT 'last', * FROM timed ORDER BY obs_time_local DESC, id DESC LIMIT 10)
)
