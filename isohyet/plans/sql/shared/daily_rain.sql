SELECT station_id, obs_date, max(precipitation_total) AS rainfall
FROM dated WHERE precipitation_total IS NOT NULL GROUP BY ALL
