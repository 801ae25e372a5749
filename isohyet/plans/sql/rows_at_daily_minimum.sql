SELECT * FROM rows_at_lows
