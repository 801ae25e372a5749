SELECT station_id, time_bucket(INTERVAL 10 MINUTE, obs_time_local) - to_minutes(earlier) AS period_start,
       count(*) AS readings, count(*) FILTER (precipitation_rate >= 2.5) AS wet_readings,
       max(wind_gust_avg) AS max_gust, avg(precipitation_rate) AS avg_rain_rate
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM observations WHERE qc_status = 1) GROUP BY ALL
