WITH observations AS (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0',
                      '7.5', '10.0', '+Inf']) AS le
    FROM (SELECT DISTINCT log_id, service, endpoint, duration_ms FROM app_logs WHERE duration_ms IS NOT NULL)
)
SELECT service, endpoint, le,
       count(*) FILTER (le = '+Inf' OR duration_ms <= TRY_CAST(le AS DECIMAL(12, 3)) * 1000) AS bucket_count,
       count(*) AS sample_count,
       sum(duration_ms) / 1000 AS sum_seconds
FROM observations
GROUP BY ALL
