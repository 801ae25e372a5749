-- All seven daily extremes of every station-day.
SELECT station_id, obs_date AS obs_day, max(obs_time_local) AS obs_time_local,
       max(precipitation_total) AS recorded_data, 'Total Rainfall' AS parameter
FROM dated GROUP BY station_id, obs_date
UNION ALL
SELECT station_id, obs_date, obs_time_local, reading, parameter
FROM dated UNPIVOT (reading FOR parameter IN (
    temperature_avg AS 'Maximum Temperature', heat_index_avg AS 'Maximum Heat Index',
    wind_speed_avg AS 'Maximum Wind Speed', wind_gust_avg AS 'Maximum Wind Gust',
    solar_radiation_high AS 'Maximum Solar Radiation', pressure_min AS 'Minimum Pressure'))
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, parameter
    ORDER BY if(parameter = 'Minimum Pressure', reading, -reading), obs_time_local) = 1
