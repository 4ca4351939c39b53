WITH linked AS (
    SELECT *,
           lead(last_modified) OVER history AS valid_to,
           lead(is_delete_marker) OVER history AS next_is_marker,
           max(version_id) FILTER (last_modified <= TIMESTAMPTZ '2025-01-15 00:00:00+00')
               OVER (PARTITION BY bucket_name, object_key) AS visible_id
    FROM stored_objects
    WINDOW history AS (PARTITION BY bucket_name, object_key ORDER BY version_id)
)
SELECT version_id, bucket_name, object_key,
       row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY version_id)::INT AS version_no,
       last_modified AS valid_from,
       valid_to,
       CASE next_is_marker WHEN true THEN 'delete' WHEN false THEN 'overwrite' END AS ended_by,
       version_id IS NOT DISTINCT FROM visible_id AS visible_as_of
FROM linked
WHERE NOT is_delete_marker
