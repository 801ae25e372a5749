SELECT id, station_id, obs_time_local, wind_direction_avg,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + round(angle / 45)::INTEGER] AS compass_point
FROM (SELECT *, (wind_direction_avg % 360 + 360) % 360 AS angle FROM observations)
