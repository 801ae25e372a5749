SELECT station_id, obs_date,
       CASE WHEN observation_count > 0 THEN 'loaded' WHEN observation_count = 0 THEN 'empty'
            WHEN tries > 0 THEN 'failed' ELSE 'missing' END AS status,
       coalesce(tries, 0) AS attempts, payload_id, observation_count
FROM (SELECT DISTINCT station_id, obs_date, date_key FROM request_days)
LEFT JOIN (SELECT station_id, date_key, count(*) AS tries FROM history_payloads GROUP BY ALL)
    USING (station_id, date_key)
LEFT JOIN chosen_payloads USING (station_id, date_key)
