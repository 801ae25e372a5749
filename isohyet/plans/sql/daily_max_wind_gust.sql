SELECT * FROM extremes WHERE parameter = 'Maximum Wind Gust'
