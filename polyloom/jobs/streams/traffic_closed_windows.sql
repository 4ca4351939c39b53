WITH events AS (
    SELECT *, date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 73 HOURS AS closes_at
    FROM (SELECT DISTINCT event_id, event_time, device_type, duration_sec FROM web_events)
), judged AS (
    SELECT *, max(event_time) OVER (ORDER BY event_id) >= closes_at AS late FROM events
)
SELECT window_start, device_type,
       count(*) FILTER (NOT late) AS event_count,
       CAST(coalesce(sum(duration_sec) FILTER (NOT late), 0) AS BIGINT) AS total_duration,
       count(*) FILTER (late) AS late_count
FROM judged
WHERE closes_at <= (SELECT max(event_time) FROM events)
GROUP BY window_start, device_type
