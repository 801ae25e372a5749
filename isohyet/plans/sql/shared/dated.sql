-- Observations with their date, and the days from it to their station's latest date.
SELECT *, obs_time_local::DATE AS obs_date,
       max(obs_time_local::DATE) OVER (PARTITION BY station_id) - obs_time_local::DATE AS age
FROM observations
