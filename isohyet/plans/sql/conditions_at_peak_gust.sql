SELECT obs_time_local::DATE AS obs_day, * FROM observations WHERE wind_gust_avg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, obs_day ORDER BY wind_gust_avg DESC, obs_time_local, id) = 1
