WITH updates AS (
    SELECT station_id, neighborhood, country, latitude, longitude
    FROM current_rows
    WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY station_id ORDER BY fetched_at DESC, payload_id DESC, obs_position DESC) = 1
)
SELECT *, if(station_id IN (SELECT station_id FROM stations), 'replaced', 'inserted') AS "action" FROM updates
UNION ALL
SELECT *, 'kept' FROM stations ANTI JOIN updates USING (station_id)
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY neighborhood, country, latitude, longitude) = 1
