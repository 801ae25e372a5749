SELECT * FROM extremes WHERE obs_day BETWEEN '2023-07-22' AND '2023-08-03' AND parameter <> 'Minimum Pressure'
