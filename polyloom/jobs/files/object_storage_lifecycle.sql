WITH objects AS (
    SELECT *, coalesce(storage_class, 'STANDARD') AS class
    FROM stored_objects
    QUALIFY version_id = max(version_id) OVER (PARTITION BY bucket_name, object_key)
)
SELECT bucket_name,
       left(object_key, strpos(object_key, '/')) AS prefix,
       class AS storage_class,
       CASE WHEN last_modified < TIMESTAMPTZ '2025-02-01 00:00:00+00' - INTERVAL 90 DAY THEN 'delete'
            WHEN last_modified < TIMESTAMPTZ '2025-02-01 00:00:00+00' - INTERVAL 30 DAY
                 AND class NOT IN ('GLACIER', 'DEEP_ARCHIVE') THEN 'transition'
            ELSE 'keep' END AS action,
       count(*) AS object_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       max(last_modified) AS newest
FROM objects
WHERE NOT is_delete_marker
GROUP BY ALL
