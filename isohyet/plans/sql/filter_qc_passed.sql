SELECT * FROM observations WHERE qc_status = 1
