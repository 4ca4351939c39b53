WITH links AS (
    SELECT src_id AS a, dst_id AS b FROM graph_edges WHERE rel_type = 'KNOWS' AND src_id <> dst_id
    UNION
    SELECT dst_id, src_id FROM graph_edges WHERE rel_type = 'KNOWS' AND src_id <> dst_id
), closed AS (
    SELECT one.a, count(*) AS found
    FROM links one
    JOIN links two ON two.a = one.a AND two.b > one.b
    JOIN links three ON three.a = one.b AND three.b = two.b
    GROUP BY one.a
)
SELECT a AS person_id, friend_count, coalesce(found, 0) AS triangle_count,
       coalesce(2 * found / (friend_count * (friend_count - 1)), 0) AS clustering
FROM (SELECT a, count(*) AS friend_count FROM links GROUP BY a) LEFT JOIN closed USING (a)
