-- Every ordered pair of different stations, with the haversine distance between them.
SELECT a.station_id, b.station_id AS other_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS km
FROM station_positions a
JOIN station_positions b ON a.station_id <> b.station_id
