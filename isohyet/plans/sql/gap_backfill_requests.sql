WITH calendar AS (
    SELECT station_id, obs_date, count(DISTINCT time_bucket(INTERVAL 5 MINUTE, obs_time_local)) AS slots
    FROM (
        SELECT station_id,
               unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
        FROM dated GROUP BY station_id
    )
    LEFT JOIN dated USING (station_id, obs_date)
    GROUP BY 1, 2
), gaps AS (
    SELECT *, coalesce(max(obs_date + 1) FILTER (slots / 288 >= 0.9) OVER w, min(obs_date) OVER w) AS gap_start
    FROM calendar WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)
)
SELECT station_id, min(obs_date)::VARCHAR AS start_date, max(obs_date)::VARCHAR AS end_date,
       sum(288 - slots)::BIGINT AS missing_slots
FROM gaps WHERE slots / 288 < 0.9
GROUP BY station_id, gap_start, (obs_date - gap_start) // 90
