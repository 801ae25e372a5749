SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY obs_date, obs_position) - 1 AS row_index,
       h.* EXCLUDE (payload_id, fetched_at, obs_position)
FROM request_days
JOIN chosen_payloads USING (station_id, date_key)
JOIN history_rows h USING (payload_id)
