SELECT station_id, obs_time_local, id AS kept_id, copies, versions, qc_status, temperature_avg,
       precipitation_rate
FROM observations
JOIN (
    SELECT max(id) AS id, sum(copies)::BIGINT AS copies, count(*) AS versions
    FROM (SELECT * EXCLUDE (id), max(id) AS id, count(*) AS copies FROM observations GROUP BY ALL)
    GROUP BY station_id, obs_time_local
) USING (id)
