WITH declared AS (
    SELECT column_name, (row_number() OVER () - 1)::INTEGER AS "position",
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE measurements)
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM measurements) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, "position", data_type, (SELECT count(*) FROM measurements) AS row_count,
       count(cell) FILTER (data_type <> 'double' OR cell NOT LIKE '%nan') AS non_null_count,
       count(cell) FILTER (data_type = 'double' AND cell LIKE '%nan') AS nan_count
FROM declared LEFT JOIN cells USING (column_name) GROUP BY 1, 2, 3
