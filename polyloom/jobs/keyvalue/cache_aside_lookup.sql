WITH requests AS (
    SELECT kv_key, count(DISTINCT seq) AS request_count
    FROM kv_commands
    WHERE command = 'GET' AND starts_with(kv_key, 'user:')
    GROUP BY kv_key
), live AS (
    SELECT kv_key, val, ts + to_seconds(ttl_sec) AS expiry
    FROM kv_commands
    WHERE command IN ('SET', 'DEL') AND ts <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY kv_key ORDER BY seq DESC) = 1
        AND command = 'SET' AND val IS NOT NULL AND (ttl_sec IS NULL OR expiry > TIMESTAMPTZ '2025-02-01 00:00:00+00')
)
SELECT kv_key,
       CASE WHEN val IS NOT NULL THEN 'cache' WHEN user_id IS NOT NULL THEN 'database' ELSE 'missing' END AS source,
       val AS cached_value,
       CASE WHEN val IS NULL THEN username END AS username,
       CASE WHEN source = 'database' THEN TIMESTAMPTZ '2025-02-01 01:00:00+00' ELSE expiry END AS expires_at,
       request_count
FROM requests LEFT JOIN live USING (kv_key) LEFT JOIN user_profiles ON kv_key = 'user:' || user_id
