SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY round(km * 1000), other_id))::INTEGER
           AS neighbor_rank,
       other_id AS neighbor_id, round(km * 1000)::BIGINT AS distance_m
FROM station_pairs WHERE distance_m <= 25000 QUALIFY neighbor_rank <= 3
