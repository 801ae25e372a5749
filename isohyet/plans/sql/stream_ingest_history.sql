SELECT * EXCLUDE (fetched_at) FROM history_rows
