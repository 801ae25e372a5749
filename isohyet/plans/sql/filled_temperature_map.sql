-- Each step holds the whole map so far: the cells of the step before, and the ring around them.
WITH RECURSIVE grown AS (
    SELECT 0 AS step, obs_date, grid_y, grid_x, 0 AS fill_round, avg(high) AS max_temp
    FROM (
        SELECT obs_date, floor(latitude * 10)::BIGINT AS grid_y, floor(longitude * 10)::BIGINT AS grid_x,
               station_id,
               max(temperature_avg) AS high
        FROM dated WHERE qc_status = 1 AND temperature_avg IS NOT NULL AND latitude IS NOT NULL
            AND longitude IS NOT NULL
        GROUP BY ALL
    ) GROUP BY obs_date, grid_y, grid_x
    UNION ALL (
        SELECT step + 1, obs_date, grid_y, grid_x, fill_round, max_temp FROM grown WHERE step < 3
        UNION ALL
        SELECT step + 1, obs_date, grid_y, grid_x, step + 1, avg(max_temp)
        FROM (
            SELECT step, obs_date, max_temp, grid_y + unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS grid_y,
                   grid_x + unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS grid_x
            FROM grown WHERE step < 3
        ) ANTI JOIN grown USING (obs_date, grid_y, grid_x)
        GROUP BY step, obs_date, grid_y, grid_x
    )
)
SELECT * EXCLUDE (step) FROM grown WHERE step = 3
