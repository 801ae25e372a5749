SELECT * FROM observations WHERE station_id IN (SELECT station_id FROM list_entries)
