SELECT station_id, hour(obs_time_local)::INTEGER AS hour_of_day, count(*) AS readings,
       avg(temperature_avg) AS avg_temp,
       quantile_cont(temperature_avg, 0.1) AS p10_temp, quantile_cont(temperature_avg, 0.5) AS median_temp,
       quantile_cont(temperature_avg, 0.9) AS p90_temp
FROM observations WHERE qc_status = 1 AND temperature_avg IS NOT NULL GROUP BY ALL
