WITH current AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM kv_commands)
    QUALIFY count(*) FILTER (command = 'DEL') OVER (PARTITION BY kv_key ORDER BY seq DESC) = 0
), members AS (
    SELECT *
    FROM current
    WHERE kv_field IS NOT NULL AND (command = 'ZREM' OR (command = 'ZADD' AND NOT isnan(score)))
    QUALIFY seq = max(seq) OVER (PARTITION BY kv_key, kv_field)
)
SELECT kv_key, kv_field AS member, score,
       row_number() OVER (PARTITION BY kv_key ORDER BY score, kv_field) - 1 AS rank,
       count(*) OVER (PARTITION BY kv_key) AS member_count
FROM members
WHERE command = 'ZADD'
