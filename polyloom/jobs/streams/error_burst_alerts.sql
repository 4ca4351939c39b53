WITH covered AS (
    SELECT date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
    FROM (SELECT DISTINCT log_id, ts FROM app_logs WHERE log_level = 'ERROR')
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS error_count, count(*) > 100 AS alert
FROM covered
GROUP BY window_start
