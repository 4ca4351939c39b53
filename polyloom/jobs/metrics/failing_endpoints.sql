SELECT service, endpoint, count(*) AS hit_count, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms,
       row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, endpoint)::INT AS rank
FROM (SELECT DISTINCT * FROM app_logs)
WHERE status_code >= 500 AND endpoint IS NOT NULL
GROUP BY service, endpoint
QUALIFY rank <= 3
