SELECT * FROM daily_rain LEFT JOIN (SELECT DISTINCT * FROM stations) USING (station_id)
