SELECT * FROM uploaded_rows
