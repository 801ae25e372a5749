-- The newest good history payload of each station-day.
SELECT station_id, date_key, payload_id, len(items) AS observation_count
FROM good_payloads
WHERE source = 'history'
QUALIFY row_number() OVER (PARTITION BY station_id, date_key ORDER BY fetched_at DESC, payload_id DESC) = 1
