SELECT id, station_id, obs_time_local,
       max(wet) OVER (w RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 10 MINUTE FOLLOWING)
           AS rain_within_10_minutes,
       max(wet) OVER (w RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 20 MINUTE FOLLOWING)
           AS rain_within_20_minutes,
       max(wet) OVER (w RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 30 MINUTE FOLLOWING)
           AS rain_within_30_minutes
FROM (SELECT *, (precipitation_rate >= 2.5)::INTEGER AS wet FROM observations)
WINDOW w AS (PARTITION BY station_id ORDER BY obs_time_local)
