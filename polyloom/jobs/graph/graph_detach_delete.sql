WITH ends AS (
    SELECT edge_id, src_id AS user_id FROM graph_edges WHERE src_label = 'Person'
    UNION SELECT edge_id, dst_id FROM graph_edges WHERE dst_label = 'Person'
), removed AS (
    SELECT DISTINCT edge_id, true AS gone FROM ends JOIN user_profiles USING (user_id) WHERE status = 'suspended'
)
SELECT user_id, CASE WHEN age < 18 THEN true END AS minor,
       count(edge_id) - count(gone) AS edges_left, count(gone) AS edges_removed
FROM user_profiles LEFT JOIN ends USING (user_id) LEFT JOIN removed USING (edge_id)
WHERE status IS DISTINCT FROM 'suspended'
GROUP BY ALL
