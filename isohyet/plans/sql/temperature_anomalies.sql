SELECT station_id, obs_date, readings, min_temp - normal_min_temp AS min_anomaly,
       max_temp - normal_max_temp AS max_anomaly, avg_temp - normal_avg_temp AS avg_anomaly
FROM daily_temperatures LEFT JOIN monthly_normals ON month_no = month(obs_date)
