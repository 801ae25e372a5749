WITH parallels AS (
    SELECT *, unnest(range(floor(latitude * 20)::INTEGER - 3, floor(latitude * 20)::INTEGER + 4))::INTEGER
               AS grid_y
    FROM station_positions
), nodes AS (
    SELECT station_id, grid_y, grid_x, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(grid_y / 20 - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(grid_y / 20))
            * pow(sin(radians(grid_x / 20 - longitude) / 2), 2)))) AS km
    FROM (SELECT *, unnest(range(-3600, 3600))::INTEGER AS grid_x FROM parallels WHERE abs(grid_y) <= 1800)
)
SELECT obs_date, grid_y, grid_x, count(*) AS station_count,
       sum(rainfall / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS rainfall
FROM daily_rain JOIN nodes USING (station_id) WHERE km <= 10 GROUP BY ALL
