SELECT user_id, page_url,
       sum(CASE event_type WHEN 'add_to_cart' THEN 1 ELSE -1 END)::BIGINT AS quantity,
       last(event_id ORDER BY event_time, event_id) FILTER (event_type = 'add_to_cart') AS last_event_id,
       max(event_time) FILTER (event_type = 'add_to_cart') AS last_added_at
FROM (SELECT DISTINCT * FROM web_events)
WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND user_id IS NOT NULL AND page_url IS NOT NULL
GROUP BY user_id, page_url
HAVING quantity > 0
