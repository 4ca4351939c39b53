WITH counted AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket
    FROM app_logs
    WHERE received_at <= ts + INTERVAL 24 HOUR
)
SELECT bucket, service, endpoint, count(*) AS request_count,
       avg(duration_ms) AS avg_response, min(duration_ms) AS min_response, max(duration_ms) AS max_response,
       count(*) FILTER (status_code >= 500) AS error_count,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_error_count,
       error_count / request_count AS error_rate
FROM counted
WHERE bucket + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM counted) - INTERVAL 5 MINUTE
GROUP BY bucket, service, endpoint
