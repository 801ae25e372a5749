SELECT * FROM cleaned WHERE station_id IS NOT NULL AND obs_time_local IS NOT NULL
