WITH RECURSIVE links AS (
    SELECT src_id AS a, dst_id AS b FROM graph_edges UNION SELECT dst_id, src_id FROM graph_edges
), source AS (
    SELECT id
    FROM (SELECT unnest([src_id, dst_id]) AS id FROM graph_edges WHERE rel_type = 'KNOWS' AND src_id <> dst_id)
    GROUP BY id
    ORDER BY count(*) DESC, id
    LIMIT 1
), walks(node_id, hops, path) AS (
    SELECT id, 0, [id] FROM source
    UNION ALL
    SELECT b, hops + 1, min(list_append(path, b)) FROM walks JOIN links ON a = node_id WHERE hops < 5 GROUP BY b, hops
)
SELECT node_id, min(hops) AS hops, arg_min(path, hops) AS path FROM walks GROUP BY node_id HAVING min(hops) > 0
