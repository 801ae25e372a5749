SELECT station_id, obs_date AS obs_day,
       first(obs_time_local ORDER BY pressure_min, obs_time_local) AS obs_time_local,
       min(pressure_min) AS recorded_data, 'Minimum Pressure' AS parameter,
       max(pressure_min) AS as_written_data,
       first(obs_time_local ORDER BY pressure_min DESC, obs_time_local) AS as_written_time
FROM dated
WHERE pressure_min IS NOT NULL AND obs_time_local BETWEEN '2023-07-22 00:00:00' AND '2023-08-03 23:59:59'
GROUP BY station_id, obs_date
