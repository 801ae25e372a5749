SELECT id, station_id, obs_time_local, obs_time_local::DATE AS "date",
       month(obs_time_local)::INTEGER AS "month", day(obs_time_local)::INTEGER AS "day",
       hour(obs_time_local)::INTEGER AS "hour", minute(obs_time_local)::INTEGER AS "minute",
       qc_status, solar_radiation_high, uv_high, dew_point_avg, temperature_avg, humidity_avg,
       heat_index_avg, pressure_max, pressure_trend, wind_direction_avg, wind_chill_avg, wind_gust_avg,
       wind_speed_avg, precipitation_rate, precipitation_total, previous_obs_time_local, is_5_minutes_interval,
       coalesce((target_rate_10 >= 2.5)::INTEGER * (2 * is_5_minutes_interval::INTEGER - 1), 0)
           AS rain_in_10_minutes,
       coalesce((target_rate_20 >= 2.5)::INTEGER * (2 * is_5_minutes_interval::INTEGER - 1), 0)
           AS rain_in_20_minutes,
       coalesce((target_rate_30 >= 2.5)::INTEGER * (2 * is_5_minutes_interval::INTEGER - 1), 0)
           AS rain_in_30_minutes
FROM targeted
