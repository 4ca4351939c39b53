WITH calls AS (
    SELECT *,
           count(*) FILTER (op = 'write') OVER (PARTITION BY secret_path ORDER BY seq) AS newest,
           max(seq) FILTER (ts <= TIMESTAMPTZ '2025-01-15 00:00:00+00') OVER (PARTITION BY secret_path) AS past
    FROM (SELECT DISTINCT * FROM secret_calls)
), states AS (
    SELECT w.secret_path, w.newest AS version_no, w.ts AS written_at, w.secret_data,
           CASE WHEN bool_or(c.op = 'destroy') THEN 'destroyed'
                WHEN arg_max(c.op, c.seq) = 'delete' THEN 'deleted'
                ELSE 'live' END AS state,
           CASE WHEN bool_or(c.op = 'destroy' AND c.seq <= w.past) THEN 'destroyed'
                WHEN arg_max(c.op, c.seq) FILTER (c.seq <= w.past) = 'delete' THEN 'deleted'
                WHEN bool_or(w.seq <= w.past) THEN 'live' END AS state_as_of
    FROM calls w
    LEFT JOIN calls c
      ON c.secret_path = w.secret_path AND c.seq > w.seq AND c.op IN ('delete', 'undelete', 'destroy')
     AND (list_contains(c.versions, w.newest)
          OR c.op = 'delete' AND coalesce(len(c.versions), 0) = 0 AND c.newest = w.newest)
    WHERE w.op = 'write'
    GROUP BY 1, 2, 3, 4
)
SELECT secret_path, version_no, written_at, state, state_as_of,
       CASE WHEN state_as_of = 'live' THEN secret_data END AS data_as_of,
       coalesce(state_as_of = 'live' AND version_no = count(state_as_of) OVER (PARTITION BY secret_path), false)
           AS served_as_of
FROM states
