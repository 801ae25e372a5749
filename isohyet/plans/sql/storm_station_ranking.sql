SELECT *, if(peak_gust IS NULL, NULL, rank() OVER (PARTITION BY storm_id ORDER BY peak_gust DESC NULLS LAST))
           AS gust_rank
FROM (
    SELECT storm_id, station_id, storm_name, count(*) AS readings, max(wind_gust_avg) AS peak_gust,
           first(obs_time_local ORDER BY wind_gust_avg DESC, obs_time_local)
               FILTER (wind_gust_avg IS NOT NULL) AS peak_gust_time,
           min(pressure_min) AS lowest_pressure, max(precipitation_rate) AS peak_rain_rate
    FROM observations
    JOIN storm_periods ON obs_time_local >= start_local AND (end_local IS NULL OR obs_time_local <= end_local)
    WHERE qc_status = 1 GROUP BY ALL
)
