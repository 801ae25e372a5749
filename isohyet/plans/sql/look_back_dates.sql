SELECT station_id, max(obs_date) AS latest_date, max(obs_date) - 28 AS temperature_from,
       max(obs_date) - 56 AS wind_from
FROM dated GROUP BY station_id
