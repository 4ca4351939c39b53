SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC)::INT AS feed_position,
       count(DISTINCT event_type) OVER (PARTITION BY user_id)::INT AS type_count,
       event_id, event_time, event_type, page_url
FROM (SELECT DISTINCT * FROM web_events)
WHERE user_id IS NOT NULL
QUALIFY feed_position <= 10 AND type_count > 5
