SELECT station_id, latest_time, latest_time::DATE AS latest_date,
       (max(latest_time::DATE) OVER () - latest_time::DATE)::INTEGER AS days_behind,
       listed IS NOT NULL AS registered
FROM (SELECT station_id, max(obs_time_local) AS latest_time FROM observations GROUP BY ALL)
FULL JOIN (SELECT DISTINCT station_id, true AS listed FROM stations WHERE station_id IS NOT NULL)
    USING (station_id)
