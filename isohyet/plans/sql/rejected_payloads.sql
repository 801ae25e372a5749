SELECT * EXCLUDE (body) FROM judged_payloads WHERE reason IS NOT NULL
