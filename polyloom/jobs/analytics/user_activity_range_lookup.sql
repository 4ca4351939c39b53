SELECT log_id, row_number() OVER (PARTITION BY log_id ORDER BY event_time DESC, event_id DESC) AS hit_position,
       user_id, event_id, event_time, event_type, page_url
FROM (SELECT DISTINCT log_id, user_id, ts FROM app_logs WHERE log_level IN ('ERROR', 'CRITICAL'))
JOIN (SELECT DISTINCT * FROM web_events WHERE event_type <> 'pageview') USING (user_id)
WHERE event_time BETWEEN ts - INTERVAL 24 HOURS AND ts
QUALIFY hit_position <= 10
