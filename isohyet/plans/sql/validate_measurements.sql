SELECT id, "rule", station_id, obs_time_local
FROM (
    SELECT id, station_id, obs_time_local,
           station_id IS NULL OR obs_time_local IS NULL AS missing_key,
           qc_status IS NULL OR qc_status <> 1 AS qc_not_passed,
           id IN (
               SELECT id FROM measurements
               WHERE list_contains([*COLUMNS(* EXCLUDE (id, station_id, obs_time_utc, obs_time_local,
                   qc_status))], 'NaN'::DOUBLE)
           ) AS not_a_number,
           wind_direction_avg < 0 OR wind_direction_avg > 360 AS direction_range,
           humidity_avg < 0 OR humidity_avg > 100 AS humidity_range,
           temperature_avg < temperature_low OR temperature_avg > temperature_high AS temperature_order,
           wind_gust_avg < wind_gust_low OR wind_gust_avg > wind_gust_high AS gust_order,
           pressure_min <= 0 OR pressure_min > pressure_max AS pressure_range
    FROM cleaned
) UNPIVOT (broken FOR "rule" IN (COLUMNS(* EXCLUDE (id, station_id, obs_time_local))))
WHERE broken
