SELECT o.id, o.station_id, o.obs_time_local, b.id AS baseline_id,
       o.temperature_avg - b.temperature_avg AS temperature_change,
       o.humidity_avg - b.humidity_avg AS humidity_change,
       o.pressure_max - b.pressure_max AS pressure_change,
       o.solar_radiation_high - b.solar_radiation_high AS solar_change
FROM observations o
LEFT JOIN observations b ON b.station_id = o.station_id
    AND b.obs_time_local BETWEEN o.obs_time_local - INTERVAL 40 MINUTE AND o.obs_time_local - INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY b.obs_time_local DESC, b.id DESC) = 1
