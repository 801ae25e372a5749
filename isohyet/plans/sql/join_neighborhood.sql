SELECT * FROM daily_rain LEFT JOIN neighborhood_names USING (station_id)
