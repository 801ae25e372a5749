SELECT station_id, (10 * ceil(epoch(onset - obs_time_local) / 600))::INTEGER AS minutes_before,
       count(DISTINCT onset) AS onsets, count(*) AS readings, avg(temperature_avg) AS avg_temp,
       avg(humidity_avg) AS avg_humidity, avg(wind_gust_avg) AS avg_gust, avg(solar_radiation_high) AS avg_solar
FROM observations JOIN rain_onsets USING (station_id)
WHERE qc_status = 1 AND obs_time_local < onset AND obs_time_local >= onset - INTERVAL 60 MINUTE
GROUP BY ALL
