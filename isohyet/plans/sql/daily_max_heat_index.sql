SELECT * FROM extremes WHERE parameter = 'Maximum Heat Index'
