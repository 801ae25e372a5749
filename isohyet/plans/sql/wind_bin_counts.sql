SELECT * FROM wind_counts
