SELECT station_id, obs_date,
       floor(10000 * count(*) FILTER (qc_status = 1) / count(*) + 0.5) / 100 AS percent_passed
FROM dated GROUP BY station_id, obs_date
