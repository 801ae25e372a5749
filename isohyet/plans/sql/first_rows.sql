SELECT * FROM observations ORDER BY obs_time_local, id LIMIT 10
