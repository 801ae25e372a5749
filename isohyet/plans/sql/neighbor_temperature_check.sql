SELECT a.station_id, a.hour_start, a.avg_temp, count(*) AS neighbor_count,
       median(b.avg_temp) AS neighbor_median,
       round(abs(a.avg_temp - median(b.avg_temp)), 6) > 3 AS suspect
FROM hourly_temperatures a
JOIN station_pairs p ON p.station_id = a.station_id AND km <= 10
JOIN hourly_temperatures b ON b.station_id = p.other_id AND b.hour_start = a.hour_start
GROUP BY 1, 2, 3 HAVING count(*) >= 2
