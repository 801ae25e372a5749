SELECT leader_id, follower_id, (SELECT count(*) FROM rain_onsets WHERE station_id = leader_id) AS leader_onsets,
       count(*) AS followed, avg(delay) AS avg_lead_seconds
FROM (
    SELECT a.station_id AS leader_id, b.station_id AS follower_id, a.onset,
           min(epoch(b.onset - a.onset)) AS delay
    FROM station_pairs p
    JOIN rain_onsets a ON a.station_id = p.station_id
    JOIN rain_onsets b ON b.station_id = p.other_id
    WHERE km <= 15 AND b.onset > a.onset AND b.onset <= a.onset + INTERVAL 30 MINUTE
    GROUP BY ALL
) GROUP BY 1, 2
