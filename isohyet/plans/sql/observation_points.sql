SELECT id, station_id, obs_time_local, latitude, longitude, precipitation_total, 5 AS point_size
FROM observations
