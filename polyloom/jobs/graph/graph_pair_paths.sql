WITH RECURSIVE links AS (
    SELECT src_id AS a, dst_id AS b FROM graph_edges UNION SELECT dst_id, src_id FROM graph_edges
), firsts AS (
    SELECT country, first(user_id ORDER BY created_at NULLS LAST, user_id) AS id
    FROM user_profiles
    WHERE country IS NOT NULL
    GROUP BY country
), walks(origin, node_id, hops, path) AS (
    SELECT id, id, 0, [id] FROM firsts
    UNION ALL
    SELECT origin, b, hops + 1, min(list_append(path, b))
    FROM walks JOIN links ON a = node_id
    WHERE hops < 5
    GROUP BY origin, b, hops
)
SELECT one.id AS from_id, other.id AS to_id, one.country AS from_country, other.country AS to_country,
       min(hops) AS hops, arg_min(path, hops) AS path
FROM firsts one
JOIN firsts other ON one.id < other.id
LEFT JOIN walks ON origin = one.id AND node_id = other.id
GROUP BY ALL
