WITH events AS (
    SELECT DISTINCT user_id, event_id, event_time,
           event_time + to_hours(24 * CASE
               WHEN event_type = 'purchase' THEN NULL
               WHEN event_type IN ('add_to_cart', 'remove_from_cart') THEN 30
               WHEN event_type = 'login' THEN 14
               ELSE 7
           END) AS expires_at
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
)
SELECT user_id, count(*) AS live_events, count(*) - count(expires_at) AS lasting_events,
       min(event_time) AS first_time, max(event_time) AS last_time, min(expires_at) AS next_expiry
FROM events
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-02-01 00:00:00+00'
GROUP BY user_id
