SELECT * FROM extremes WHERE parameter = 'Maximum Temperature'
