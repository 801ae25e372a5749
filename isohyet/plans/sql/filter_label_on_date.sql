SELECT * FROM labelled WHERE "date" = '2023-09-28' AND rain_in_10_minutes = 1
