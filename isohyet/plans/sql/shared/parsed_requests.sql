SELECT request_id, station_id,
       try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
       try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS final_day
FROM backfill_requests
