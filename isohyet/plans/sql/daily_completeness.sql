SELECT station_id, obs_date, count(id) AS readings, count(*) FILTER (qc_status = 1) AS qc_passed,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, obs_time_local)) AS slots_filled,
       slots_filled / 288 AS completeness
FROM (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM dated GROUP BY station_id
)
LEFT JOIN dated USING (station_id, obs_date)
GROUP BY 1, 2
