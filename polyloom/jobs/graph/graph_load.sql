WITH nodes AS (
    SELECT 'Person' AS label, user_id AS id FROM user_profiles
    UNION SELECT 'Product', product_id FROM products
    UNION SELECT src_label, src_id FROM graph_edges WHERE src_label NOT IN ('Person', 'Product')
    UNION SELECT dst_label, dst_id FROM graph_edges WHERE dst_label NOT IN ('Person', 'Product')
), items AS (
    SELECT 'node' AS kind, label AS name FROM nodes
    UNION ALL
    SELECT CASE WHEN s.id IS NULL OR d.id IS NULL THEN 'skipped' ELSE 'edge' END, rel_type
    FROM graph_edges
    LEFT JOIN nodes s ON s.label = src_label AND s.id = src_id
    LEFT JOIN nodes d ON d.label = dst_label AND d.id = dst_id
)
SELECT kind, name, count(*) AS item_count FROM items GROUP BY ALL
UNION ALL
SELECT kind, NULL, count(name)
FROM (VALUES ('node'), ('edge'), ('skipped')) AS kinds(kind) LEFT JOIN items USING (kind)
GROUP BY kind
