SELECT station_id, payload_id, obs_time_utc, latitude, longitude, precipitation_total AS "value"
FROM current_rows WHERE station_id IS NOT NULL AND obs_time_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY obs_time_utc DESC, fetched_at DESC, payload_id DESC, obs_position DESC) = 1
