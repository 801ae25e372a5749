SELECT list_id, list_position, obs_position, c.station_id, latitude, longitude,
       precipitation_total AS "value", 5 AS point_size
FROM list_entries
JOIN (
    SELECT station_id, payload_id FROM current_payloads
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, payload_id DESC) = 1
) USING (station_id)
JOIN current_rows c USING (payload_id)
