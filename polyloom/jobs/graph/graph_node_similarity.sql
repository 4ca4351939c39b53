WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY src_id) AS size
    FROM (SELECT DISTINCT src_id, dst_id FROM graph_edges WHERE rel_type = 'PURCHASED')
), pairs AS (
    SELECT mine.src_id AS person_id, theirs.src_id AS other_id, count(*) AS shared_count,
           count(*) / (max(mine.size) + max(theirs.size) - count(*)) AS jaccard
    FROM baskets mine JOIN baskets theirs ON theirs.dst_id = mine.dst_id AND theirs.src_id <> mine.src_id
    GROUP BY ALL
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id ORDER BY jaccard DESC, other_id)::INT AS similarity_rank,
       other_id, shared_count, jaccard
FROM pairs
QUALIFY similarity_rank <= 10
