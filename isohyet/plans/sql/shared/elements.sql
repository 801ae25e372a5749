SELECT source, payload_id, fetched_at, (generate_subscripts(items, 1) - 1)::INTEGER AS obs_position,
       unnest(items) AS element
FROM good_payloads
