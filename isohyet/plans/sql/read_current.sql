SELECT * FROM current_rows
WHERE payload_id IN (SELECT payload_id FROM current_payloads SEMI JOIN list_entries USING (station_id))
