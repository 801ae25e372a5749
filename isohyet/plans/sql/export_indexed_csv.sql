SELECT row_number() OVER (ORDER BY obs_time_local NULLS LAST, id) - 1 AS row_index, * EXCLUDE (id) FROM cleaned
