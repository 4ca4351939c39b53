WITH beats AS (
    SELECT DISTINCT split_part(topic, '/', 2) AS device_id, ts
    FROM broker_messages
    WHERE regexp_full_match(topic, 'devices/[^/]+/heartbeat')
)
SELECT device_id, ts AS last_seen, ts + INTERVAL 90 SECOND AS offline_at,
       lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS back_at
FROM beats
QUALIFY coalesce(back_at, max(ts) OVER ()) > offline_at
