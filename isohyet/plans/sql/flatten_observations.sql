SELECT * FROM (SELECT * EXCLUDE (fetched_at) FROM history_rows) AS flat(
    payload_id, obs_position, stationID, obsTimeUtc, obsTimeLocal, lat, lon, solarRadiationHigh, uvHigh,
    winddirAvg,
    humidityHigh, humidityLow, humidityAvg, qcStatus, metric_tempHigh, metric_tempLow, metric_tempAvg,
    metric_windspeedHigh, metric_windspeedLow, metric_windspeedAvg, metric_windgustHigh, metric_windgustLow,
    metric_windgustAvg,
    metric_dewptHigh, metric_dewptLow, metric_dewptAvg, metric_windchillHigh, metric_windchillLow,
    metric_windchillAvg,
    metric_heatindexHigh, metric_heatindexLow, metric_heatindexAvg, metric_pressureMax, metric_pressureMin,
    metric_pressureTrend, metric_precipRate, metric_precipTotal)
