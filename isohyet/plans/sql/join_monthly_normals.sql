SELECT * EXCLUDE (month_no) FROM daily_temperatures LEFT JOIN monthly_normals ON month_no = month(obs_date)
