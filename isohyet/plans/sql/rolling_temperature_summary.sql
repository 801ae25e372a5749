SELECT d.station_id, d.obs_date, count(DISTINCT o.obs_date) AS days_with_data, count(*) AS readings,
       min(temperature_avg) AS min_temp, max(temperature_avg) AS max_temp, avg(temperature_avg) AS avg_temp,
       first(o.obs_date ORDER BY temperature_avg DESC, o.obs_date) AS max_temp_date
FROM daily_temperatures d
JOIN dated o ON o.station_id = d.station_id AND d.obs_date - o.obs_date BETWEEN 0 AND 28
WHERE qc_status = 1 AND temperature_avg IS NOT NULL
GROUP BY ALL
