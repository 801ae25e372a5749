WITH kept AS (
    SELECT station_id, obs_date, obs_time_local, arg_max(heat_index_avg, id) AS heat
    FROM dated WHERE qc_status = 1 AND heat_index_avg IS NOT NULL GROUP BY ALL
), held AS (
    SELECT *, date_diff('second', obs_time_local, least(
        lead(obs_time_local) OVER (PARTITION BY station_id ORDER BY obs_time_local),
        obs_time_local + INTERVAL 300 SECOND, obs_date + INTERVAL 1 DAY)) AS duration
    FROM kept
)
SELECT station_id, obs_date, sum(duration)::BIGINT AS covered_seconds,
       sum(if(heat >= 40, duration, 0))::BIGINT AS hot_seconds,
       sum(heat * duration) / sum(duration) AS weighted_heat_index
FROM held GROUP BY ALL
