WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([src_id, dst_id]) AS a, unnest([dst_id, src_id]) AS b
    FROM graph_edges
    WHERE rel_type = 'KNOWS' AND src_id <> dst_id
), voters AS (
    SELECT a, b FROM links UNION SELECT a, a FROM links
), states(iteration, id, label) AS (
    SELECT DISTINCT 0, a, a FROM links
    UNION ALL
    SELECT iteration + 1, a, first(label ORDER BY votes DESC, label)
    FROM (SELECT iteration, a, label, count(*) AS votes FROM states JOIN voters ON b = id GROUP BY ALL)
    WHERE iteration < 10
    GROUP BY iteration, a
)
SELECT id AS node_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM states
WHERE iteration = 10
