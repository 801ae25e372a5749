SELECT *, '/v2/pws/observations/current?stationId=' || station_id || '&format=json&units=m' AS request_path
FROM list_entries
