SELECT id, station_id, obs_time_local, qc_status, solar_radiation_high, uv_high, dew_point_avg, temperature_avg,
       humidity_avg, heat_index_avg, pressure_max, pressure_trend, wind_direction_avg, wind_chill_avg,
       wind_gust_avg,
       wind_speed_avg, precipitation_rate, precipitation_total
FROM observations
