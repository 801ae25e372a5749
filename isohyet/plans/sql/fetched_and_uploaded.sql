SELECT * FROM history_rows UNION ALL BY NAME SELECT * FROM uploaded_rows
