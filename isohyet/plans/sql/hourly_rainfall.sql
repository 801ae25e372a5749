SELECT station_id, date_trunc('hour', obs_time_local) AS hour_start, sum(amount) AS rainfall,
       count(*) AS readings,
       count(*) FILTER (precipitation_total < previous_total) AS resets
FROM rain_increments GROUP BY ALL
