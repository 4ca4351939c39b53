WITH records AS (
    SELECT DISTINCT log_id, date_trunc('hour', ts) AS bucket, log_level, service, duration_ms FROM app_logs
), grid AS (
    SELECT log_level, unnest((SELECT generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR) FROM records)) AS bucket
    FROM (SELECT DISTINCT log_level FROM records)
), busiest AS (
    SELECT bucket, log_level, service AS top_service, count(*) AS top_service_count
    FROM records
    GROUP BY bucket, log_level, service
    QUALIFY row_number() OVER (PARTITION BY bucket, log_level ORDER BY count(*) DESC, service) = 1
)
SELECT bucket, log_level, count(log_id) AS log_count, avg(duration_ms) AS avg_duration, top_service, top_service_count
FROM grid LEFT JOIN records USING (bucket, log_level) LEFT JOIN busiest USING (bucket, log_level)
GROUP BY ALL
