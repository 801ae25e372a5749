-- Each weight is the slope between what the other wave leaves unexplained of its own wave and of the temperature.
WITH waves AS (
    SELECT station_id, temperature_avg AS t,
           cos(2 * pi() * epoch(obs_time_local::TIME) / 86400) AS c,
           sin(2 * pi() * epoch(obs_time_local::TIME) / 86400) AS s
    FROM observations WHERE qc_status = 1 AND temperature_avg IS NOT NULL
    QUALIFY count(DISTINCT hour(obs_time_local)) OVER (PARTITION BY station_id) >= 6
), weights AS (
    SELECT station_id, regr_slope(t, own_c) AS cos_weight, regr_slope(t, own_s) AS sin_weight
    FROM (
        SELECT *, c - s * regr_slope(c, s) OVER w AS own_c, s - c * regr_slope(s, c) OVER w AS own_s
        FROM waves WINDOW w AS (PARTITION BY station_id)
    ) GROUP BY ALL
)
SELECT station_id, count(*) AS readings, avg(t - cos_weight * c - sin_weight * s) AS intercept, cos_weight,
       sin_weight,
       stddev_pop(t - cos_weight * c - sin_weight * s) AS rmse
FROM waves JOIN weights USING (station_id) GROUP BY ALL
