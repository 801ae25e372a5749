SELECT request_id, CASE WHEN station_id IS NULL THEN 'no_station' WHEN first_day IS NULL THEN 'bad_start_date'
                        WHEN final_day IS NULL THEN 'bad_end_date'
                        WHEN final_day < first_day THEN 'reversed_range' END AS problem
FROM parsed_requests
