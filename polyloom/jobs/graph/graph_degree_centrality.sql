WITH ends AS (
    SELECT src_id AS node_id, dst_id AS other, true AS leaves FROM graph_edges
    UNION ALL
    SELECT dst_id, src_id, false FROM graph_edges
)
SELECT node_id,
       count(*) FILTER (NOT leaves) AS in_degree,
       count(*) FILTER (leaves) AS out_degree,
       count(*) AS total_degree,
       count(DISTINCT other) FILTER (other <> node_id) AS neighbour_count,
       coalesce(neighbour_count / nullif(count(*) OVER () - 1, 0), 0) AS centrality
FROM ends
GROUP BY node_id
