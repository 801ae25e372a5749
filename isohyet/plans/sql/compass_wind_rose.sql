SELECT station_id,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + round(wind_direction_avg / 45)::INTEGER]
           AS compass_point,
       count(*) AS occurrence, 100 * count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS frequency,
       avg(wind_gust_avg) AS avg_gust, max(wind_gust_avg) AS max_gust
FROM cleaned
WHERE station_id IS NOT NULL AND qc_status = 1 AND wind_gust_avg > 0 AND wind_direction_avg BETWEEN 0 AND 360
GROUP BY 1, 2
