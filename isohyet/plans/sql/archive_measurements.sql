SELECT obs_time_local::DATE AS obs_date, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
       count(*) FILTER (qc_status = 1) AS qc_passed, min(id) AS min_id, max(id) AS max_id
FROM measurements GROUP BY ALL
