SELECT * FROM extremes
