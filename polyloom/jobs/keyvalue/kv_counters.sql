WITH current AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM kv_commands)
    QUALIFY count(*) FILTER (command = 'DEL') OVER (PARTITION BY kv_key ORDER BY seq DESC) = 0
)
SELECT kv_key, CASE WHEN command = 'HINCRBY' THEN kv_field END AS kv_field,
       sum(coalesce(amount, 1) * CASE WHEN command = 'DECRBY' THEN -1 ELSE 1 END)::BIGINT AS counter_value,
       count(*) AS update_count
FROM current
WHERE command IN ('INCRBY', 'DECRBY') OR (command = 'HINCRBY' AND current.kv_field IS NOT NULL)
GROUP BY ALL
