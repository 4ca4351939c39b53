WITH RECURSIVE nodes AS (
    SELECT DISTINCT unnest([src_id, dst_id]) AS id FROM graph_edges WHERE rel_type = 'KNOWS'
), links AS (
    SELECT *, count(*) OVER (PARTITION BY src_id) AS degree
    FROM (SELECT DISTINCT src_id, dst_id FROM graph_edges WHERE rel_type = 'KNOWS' AND src_id <> dst_id)
), ranks(iteration, id, value) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, id,
           0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0)
               + coalesce(sum(value) FILTER (id NOT IN (SELECT src_id FROM links)) OVER (), 0) / count(*) OVER ())
    FROM ranks
    LEFT JOIN (SELECT dst_id AS id, sum(value / degree) AS received
               FROM ranks JOIN links ON src_id = id
               GROUP BY dst_id) USING (id)
    WHERE iteration < 20
)
SELECT id AS node_id, value AS pagerank FROM ranks WHERE iteration = 20
