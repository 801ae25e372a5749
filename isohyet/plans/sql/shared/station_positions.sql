SELECT station_id, latitude, longitude
FROM stations
WHERE station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
