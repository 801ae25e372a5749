SELECT *, '/v2/pws/history/all?stationId=' || station_id || '&format=json&units=m&date=' || date_key
           AS request_path
FROM request_days
