SELECT * FROM extremes WHERE parameter = 'Maximum Solar Radiation'
