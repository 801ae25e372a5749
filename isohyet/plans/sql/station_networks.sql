WITH RECURSIVE reached AS (
    SELECT station_id, station_id AS member FROM station_positions
    UNION
    SELECT r.station_id, other_id FROM reached r JOIN station_pairs p ON p.station_id = member AND km <= 5
)
SELECT station_id, min(member) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM station_pairs p WHERE p.station_id = r.station_id AND km <= 5) AS link_count
FROM reached r GROUP BY station_id
