WITH links AS (
    SELECT DISTINCT unnest([src_id, dst_id]) AS a, unnest([dst_id, src_id]) AS b
    FROM graph_edges
    WHERE rel_type = 'KNOWS' AND src_id <> dst_id
), paths AS (
    SELECT x.a, y.b, 2 AS steps FROM links x JOIN links y ON x.b = y.a
    UNION ALL
    SELECT x.a, z.b, 3
    FROM links x JOIN links y ON x.b = y.a JOIN links z ON y.b = z.a
    WHERE y.b <> x.a AND z.b <> x.b
)
SELECT a AS person_id,
       row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b)::INT AS suggestion_rank,
       b AS suggested_id,
       count(*) AS path_count,
       count(*) FILTER (steps = 2) AS mutual_friends
FROM paths ANTI JOIN links USING (a, b)
WHERE a <> b
GROUP BY a, b
QUALIFY suggestion_rank <= 3
