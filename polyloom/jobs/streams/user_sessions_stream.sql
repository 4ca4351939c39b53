WITH marked AS (
    SELECT *, event_time >= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
              AS opens
    FROM (SELECT DISTINCT event_id, user_id, event_time, event_type FROM web_events WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered
GROUP BY user_id, session_no
