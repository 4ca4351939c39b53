WITH current AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM kv_commands)
    QUALIFY count(*) FILTER (command = 'DEL') OVER (PARTITION BY kv_key ORDER BY seq DESC) = 0
), lasting AS (
    SELECT *
    FROM current
    WHERE command IN ('SADD', 'SREM') AND kv_field IS NOT NULL
    QUALIFY count(*) FILTER (command = 'SREM') OVER (PARTITION BY kv_key, kv_field ORDER BY seq DESC) = 0
)
SELECT kv_key, kv_field AS member, min(seq) AS added_seq, count(*) OVER (PARTITION BY kv_key) AS set_size
FROM lasting
GROUP BY kv_key, kv_field
