SELECT * EXCLUDE (id) FROM observations
