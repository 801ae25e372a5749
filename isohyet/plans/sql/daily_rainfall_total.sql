SELECT * FROM extremes WHERE parameter = 'Total Rainfall'
