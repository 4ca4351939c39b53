WITH beats AS (
    SELECT *, max(ts) OVER (ORDER BY message_id) - INTERVAL 5 MINUTES AS clock
    FROM (
        SELECT DISTINCT message_id, ts, split_part(topic, '/', 2) AS device_id
        FROM broker_messages
        WHERE regexp_full_match(topic, 'devices/[^/]+/heartbeat')
    )
), marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts, message_id) >= INTERVAL 90 SECONDS AS is_back
    FROM beats
    WHERE ts >= clock
), numbered AS (
    SELECT *, count(*) FILTER (is_back) OVER (PARTITION BY device_id ORDER BY ts, message_id) AS spell FROM marked
)
SELECT device_id, min(ts) AS online_since, count(*) AS beat_count, max(ts) AS last_seen,
       max(ts) + INTERVAL 90 SECONDS AS offline_at
FROM numbered
GROUP BY device_id, spell
HAVING offline_at < (SELECT max(clock) FROM beats)
