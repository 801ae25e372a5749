-- The payloads of both kinds, with the reason for rejecting each bad one.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body, '$.observations') IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
            WHEN NOT list_has_all(['OBJECT'], json_type(body, '$.observations[*]')) THEN 'no_observations'
       END AS reason
FROM (
    SELECT 'history' AS source, * FROM history_payloads
    UNION ALL BY NAME
    SELECT 'current' AS source, * FROM current_payloads
)
