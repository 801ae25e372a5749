SELECT *, strftime(obs_date, '%Y%m%d') AS date_key
FROM (
    SELECT request_id, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS obs_date,
           station_id
    FROM parsed_requests
    WHERE station_id IS NOT NULL AND first_day <= final_day
)
