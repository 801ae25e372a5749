SELECT *, (sum(occurrence) OVER (PARTITION BY cleaned_neighborhood, obs_date_local))::BIGINT AS total
FROM wind_counts
