SELECT payload_id, reason,
       json_array_length(if(reason IS NULL, body, NULL), '$.observations')::INTEGER AS observation_count
FROM judged_payloads WHERE source = 'history'
