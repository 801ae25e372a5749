WITH RECURSIVE nodes AS (
    SELECT source, payload_id, fetched_at, NULL::VARCHAR AS field, element AS node FROM elements
    UNION ALL
    SELECT source, payload_id, fetched_at, concat_ws('.', field, unnest(json_keys(node))),
           unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT source, field,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT payload_id) AS payloads, min(fetched_at) AS first_fetched_at
FROM nodes WHERE json_type(node) <> 'OBJECT' GROUP BY ALL
