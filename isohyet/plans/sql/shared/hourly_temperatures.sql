SELECT station_id, date_trunc('hour', obs_time_local) AS hour_start, avg(temperature_avg) AS avg_temp
FROM observations WHERE qc_status = 1 AND temperature_avg IS NOT NULL GROUP BY ALL
