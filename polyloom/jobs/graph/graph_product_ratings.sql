SELECT product_id, product_name,
       count(*) FILTER (rel_type = 'PURCHASED') AS purchase_count,
       count(DISTINCT src_id) FILTER (rel_type = 'PURCHASED') AS buyer_count,
       avg(graph_edges.rating) FILTER (rel_type = 'PURCHASED') AS avg_rating,
       count(*) FILTER (rel_type = 'VIEWED') AS view_count
FROM products JOIN graph_edges ON dst_id = product_id
GROUP BY product_id, product_name
HAVING purchase_count > 0
