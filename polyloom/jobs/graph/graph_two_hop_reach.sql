WITH links AS (
    SELECT DISTINCT unnest([src_id, dst_id]) AS a, unnest([dst_id, src_id]) AS b
    FROM graph_edges
    WHERE rel_type = 'KNOWS' AND src_id <> dst_id
), walks AS (
    SELECT a, b, 1 AS hops FROM links
    UNION ALL
    SELECT x.a, y.b, 2 FROM links x JOIN links y ON x.b = y.a WHERE x.a <> y.b
)
SELECT a AS person_id, b AS friend_id, min(hops) AS hops, address.city AS friend_city
FROM walks LEFT JOIN user_profiles ON user_id = b
GROUP BY ALL
