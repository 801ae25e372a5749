SELECT * EXCLUDE (body), if(reason IS NULL, 'accepted', 'rejected') AS verdict FROM judged_payloads
