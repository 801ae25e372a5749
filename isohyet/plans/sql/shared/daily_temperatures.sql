SELECT station_id, obs_date, count(*) AS readings, min(temperature_avg) AS min_temp,
       max(temperature_avg) AS max_temp, avg(temperature_avg) AS avg_temp
FROM dated WHERE qc_status = 1 AND temperature_avg IS NOT NULL GROUP BY ALL
