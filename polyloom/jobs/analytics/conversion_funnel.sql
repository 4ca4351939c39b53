-- From every page view, take the earliest possible event of each following step.
WITH events AS (
    SELECT DISTINCT user_id, event_type, event_time AS t FROM web_events WHERE user_id IS NOT NULL
), chains AS (
    SELECT v.user_id, v.t + INTERVAL 24 HOUR AS deadline, c.t AS clicked, a.t AS added, p.t AS bought
    FROM (FROM events WHERE event_type = 'pageview') v
    ASOF LEFT JOIN (FROM events WHERE event_type = 'click') c ON c.user_id = v.user_id AND v.t < c.t
    ASOF LEFT JOIN (FROM events WHERE event_type = 'add_to_cart') a ON a.user_id = v.user_id AND c.t < a.t
    ASOF LEFT JOIN (FROM events WHERE event_type = 'purchase') p ON p.user_id = v.user_id AND a.t < p.t
), counts AS (
    SELECT [count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (clicked <= deadline),
            count(DISTINCT user_id) FILTER (added <= deadline),
            count(DISTINCT user_id) FILTER (bought <= deadline)] AS users
    FROM chains
)
SELECT unnest([1, 2, 3, 4]) AS step_no,
       unnest(['pageview', 'click', 'add_to_cart', 'purchase']) AS event_type,
       unnest(users) AS user_count,
       unnest(users) / nullif(users[1], 0) AS conversion
FROM counts
