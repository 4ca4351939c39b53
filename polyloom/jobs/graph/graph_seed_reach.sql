WITH links AS (
    SELECT DISTINCT unnest([src_id, dst_id]) AS a, unnest([dst_id, src_id]) AS b
    FROM graph_edges
    WHERE rel_type = 'KNOWS' AND src_id <> dst_id
), seeds AS (
    SELECT user_id AS seed FROM user_profiles WHERE status = 'suspended'
), near AS (
    SELECT seed, b AS person_id, 1 AS hops FROM seeds JOIN links ON a = seed
), reached AS (
    SELECT * FROM near UNION ALL SELECT seed, b, 2 FROM near JOIN links ON a = person_id
)
SELECT person_id, person_id IN (SELECT seed FROM seeds) AS is_seed, min(hops) AS hops,
       first(seed ORDER BY hops, seed) AS nearest_seed_id, count(DISTINCT seed) AS seed_count
FROM reached
WHERE seed <> person_id
GROUP BY person_id
