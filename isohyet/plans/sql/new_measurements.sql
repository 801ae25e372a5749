SELECT (SELECT coalesce(max(id), 0) FROM measurements) + row_number()
           OVER (ORDER BY obs_time_local, station_id) AS id,
       * EXCLUDE (payload_id, fetched_at, obs_position)
FROM (
    SELECT * FROM history_rows ANTI JOIN measurements USING (station_id, obs_time_local)
    WHERE station_id IS NOT NULL AND obs_time_local IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_time_local ORDER BY fetched_at DESC, payload_id DESC,
        obs_position DESC) = 1
)
