SELECT * EXCLUDE (obs_date, age) FROM dated WHERE age <= 28
