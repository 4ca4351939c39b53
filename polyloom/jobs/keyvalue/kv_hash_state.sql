WITH current AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM kv_commands)
    QUALIFY count(*) FILTER (command = 'DEL') OVER (PARTITION BY kv_key ORDER BY seq DESC) = 0
), fields AS (
    SELECT *
    FROM current
    WHERE kv_field IS NOT NULL AND (command = 'HDEL' OR (command = 'HSET' AND val IS NOT NULL))
    QUALIFY seq = max(seq) OVER (PARTITION BY kv_key, kv_field)
)
SELECT kv_key, count(*)::INT AS field_count, list(struct_pack(kv_field, val) ORDER BY kv_field) AS entries
FROM fields
WHERE command = 'HSET'
GROUP BY kv_key
