SELECT * FROM observations WHERE obs_time_local BETWEEN '2023-07-22 00:00:00' AND '2023-08-03 23:59:59'
