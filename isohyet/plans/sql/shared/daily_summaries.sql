-- Statistics of each day's checked rows. The times of the lows are looked up among all its rows.
SELECT d.*,
       min(obs_time_local) FILTER (temperature_avg = min_temp) AS min_temp_obs_time,
       min(obs_time_local) FILTER (heat_index_avg = min_heat_index) AS min_heat_index_obs_time,
       min(obs_time_local) FILTER (wind_chill_avg = min_wind_chill) AS min_wind_chill_obs_time
FROM (
    SELECT station_id, obs_date, age,
           min(temperature_avg) AS min_temp, min(heat_index_avg) AS min_heat_index,
           min(wind_chill_avg) AS min_wind_chill,
           avg(temperature_avg) AS avg_temp, avg(heat_index_avg) AS avg_heat_index,
           avg(wind_direction_avg) AS avg_wind_dir,
           max(temperature_avg) AS max_temp, max(heat_index_avg) AS max_heat_index,
           max(wind_chill_avg) AS max_wind_chill
    FROM dated WHERE qc_status = 1 GROUP BY ALL
) d
JOIN dated USING (station_id, obs_date)
GROUP BY ALL
