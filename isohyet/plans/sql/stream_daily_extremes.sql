SELECT station_id, obs_date AS obs_day, max(obs_time_local) AS last_time,
       max(precipitation_total) AS total_rainfall,
       max(temperature_avg) AS max_temp,
       first(obs_time_local ORDER BY temperature_avg DESC, obs_time_local)
           FILTER (temperature_avg IS NOT NULL) AS max_temp_time,
       max(wind_gust_avg) AS max_gust,
       first(obs_time_local ORDER BY wind_gust_avg DESC, obs_time_local)
           FILTER (wind_gust_avg IS NOT NULL) AS max_gust_time
FROM dated GROUP BY ALL
