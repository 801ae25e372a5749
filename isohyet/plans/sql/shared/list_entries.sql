SELECT list_id, (generate_subscripts(string_split(station_ids, ', '), 1) - 1)::INTEGER AS list_position,
       unnest(string_split(station_ids, ', ')) AS station_id
FROM station_lists
