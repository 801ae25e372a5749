WITH kept AS (
    SELECT station_id, obs_time_local AS t, arg_max(temperature_avg, id) AS v
    FROM observations WHERE qc_status = 1 AND temperature_avg IS NOT NULL GROUP BY ALL
), segments AS (
    SELECT *, lead(t) OVER w AS next_t, lead(v) OVER w AS next_v
    FROM kept WINDOW w AS (PARTITION BY station_id ORDER BY t)
), ticks AS (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, t), next_t, INTERVAL 5 MINUTE)) AS tick
    FROM segments WHERE epoch(next_t - t) <= 1800
)
SELECT station_id, t AS grid_time, v AS temperature, false AS interpolated FROM kept WHERE epoch(t) % 300 = 0
UNION ALL
SELECT station_id, tick, v + (next_v - v) * epoch(tick - t) / epoch(next_t - t), true
FROM ticks WHERE tick > t AND tick < next_t
