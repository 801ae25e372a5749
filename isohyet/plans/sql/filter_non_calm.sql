SELECT * FROM observations WHERE wind_gust_avg > 0
