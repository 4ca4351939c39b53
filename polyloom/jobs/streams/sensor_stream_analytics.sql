WITH messages AS (
    SELECT DISTINCT message_id, ts, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM broker_messages
    WHERE topic = 'sensor-data'
), readings AS (
    SELECT ts, j ->> 'device_id' AS device_id, j ->> 'sensor_type' AS sensor_type,
           TRY_CAST(j ->> 'value' AS DOUBLE) AS x
    FROM messages
    WHERE json_type(j -> 'device_id') = 'VARCHAR' AND json_type(j -> 'sensor_type') = 'VARCHAR'
      AND json_type(j -> 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT device_id, sensor_type, count(*) AS reading_count,
       avg(x) AS avg_value, min(x) AS min_value, max(x) AS max_value, max(ts) AS last_ts,
       CASE sensor_type WHEN 'temperature' THEN max(x) > 30 WHEN 'humidity' THEN max(x) > 80 ELSE false END AS alert
FROM readings
GROUP BY device_id, sensor_type
