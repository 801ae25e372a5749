SELECT station_id, obs_date, measure, min_value, count(*) AS "ties", min(obs_time_local) AS first_time,
       max(obs_time_local) AS last_time
FROM rows_at_lows GROUP BY ALL
