WITH shifted AS (
    SELECT station_id, obs_date, date_diff('second', obs_time_utc, obs_time_local) AS offset_seconds
    FROM dated WHERE obs_time_utc IS NOT NULL
), usual AS (
    SELECT station_id, offset_seconds AS usual_offset_seconds FROM shifted GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, offset_seconds) = 1
)
SELECT station_id, obs_date, offset_seconds, usual_offset_seconds, count(*) AS readings
FROM shifted JOIN usual USING (station_id) WHERE offset_seconds <> usual_offset_seconds GROUP BY ALL
