SELECT * FROM (SELECT *
           FROM observations ORDER BY obs_time_local DESC, id DESC LIMIT 10) ORDER BY obs_time_local, id
