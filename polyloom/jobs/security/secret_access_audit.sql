WITH calls AS (
    SELECT *, count(*) FILTER (op = 'write') OVER (PARTITION BY secret_path ORDER BY seq) AS newest
    FROM (SELECT DISTINCT * FROM secret_calls)
), asked AS (
    SELECT *, coalesce(read_version, nullif(newest, 0)) AS version_no FROM calls WHERE op = 'read'
)
SELECT r.seq, r.ts, r.secret_path, r.user_id, r.version_no,
       CASE WHEN NOT coalesce(r.version_no BETWEEN 1 AND r.newest, false) THEN 'missing'
            WHEN bool_or(c.op = 'destroy') THEN 'destroyed'
            WHEN arg_max(c.op, c.seq) = 'delete' THEN 'deleted'
            ELSE 'live' END AS outcome
FROM asked r
LEFT JOIN calls c
  ON c.secret_path = r.secret_path AND c.seq < r.seq AND c.newest >= r.version_no
 AND c.op IN ('delete', 'undelete', 'destroy')
 AND (list_contains(c.versions, r.version_no)
      OR c.op = 'delete' AND coalesce(len(c.versions), 0) = 0 AND c.newest = r.version_no)
GROUP BY 1, 2, 3, 4, 5, r.newest
