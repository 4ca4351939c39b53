SELECT DISTINCT knows.src_id AS person_id, knows.dst_id AS friend_id, own.dst_id AS product_id
FROM graph_edges AS knows
JOIN graph_edges AS own ON own.src_id = knows.src_id
JOIN graph_edges AS theirs ON theirs.src_id = knows.dst_id AND theirs.dst_id = own.dst_id
WHERE knows.rel_type = 'KNOWS' AND own.rel_type = 'PURCHASED' AND theirs.rel_type = 'PURCHASED'
  AND knows.src_id <> knows.dst_id AND own.dst_id NOT IN (knows.src_id, knows.dst_id)
