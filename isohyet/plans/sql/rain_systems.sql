WITH RECURSIVE wet AS (
    SELECT station_id, precipitation_rate, date_trunc('hour', obs_time_local) AS h,
           floor(latitude * 10)::BIGINT AS y, floor(longitude * 10)::BIGINT AS x,
           dense_rank() OVER (ORDER BY h, y, x) AS cell
    FROM observations WHERE precipitation_rate >= 2.5 AND latitude IS NOT NULL AND longitude IS NOT NULL
), cells AS (
    SELECT DISTINCT cell, h, y, x FROM wet
), touching AS (
    SELECT a.cell, b.cell AS other FROM cells a
    JOIN cells b ON b.h BETWEEN a.h - INTERVAL 1 HOUR AND a.h + INTERVAL 1 HOUR AND abs(a.y - b.y) <= 1
        AND abs(a.x - b.x) <= 1
), reached AS (
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell)
)
SELECT s.h AS start_hour, s.y AS start_y, s.x AS start_x, max(wet.h) AS end_hour,
       count(DISTINCT wet.cell) AS cell_count,
       count(DISTINCT station_id) AS station_count, max(precipitation_rate) AS peak_rate
FROM wet
JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
JOIN cells s ON s.cell = origin
GROUP BY 1, 2, 3
