SELECT *, floor(10000 * occurrence / total + 0.5) / 100 AS frequency
FROM (
    SELECT station_id, obs_date_local, avg_wind_dir_bin, count(*) AS occurrence,
           (sum(count(*)) OVER (PARTITION BY station_id, obs_date_local))::BIGINT AS total
    FROM wind_readings GROUP BY 1, 2, 3
)
