SELECT station_id, obs_date, readings, arithmetic_dir,
       if(sqrt(e * e + n * n) >= 1e-6, round((degrees(atan2(e, n)) + 360) % 360, 2) % 360, NULL)
           AS prevailing_dir,
       sqrt(e * e + n * n) AS steadiness
FROM (
    SELECT station_id, obs_date, count(*) AS readings, avg(wind_direction_avg) AS arithmetic_dir,
           avg(sin(radians(wind_direction_avg))) AS e, avg(cos(radians(wind_direction_avg))) AS n
    FROM dated WHERE qc_status = 1 AND wind_gust_avg > 0 AND wind_direction_avg BETWEEN 0 AND 360 GROUP BY ALL
)
