SELECT *, json_extract(if(reason IS NULL, body, NULL), '$.observations[*]') AS items
FROM judged_payloads
WHERE reason IS NULL
