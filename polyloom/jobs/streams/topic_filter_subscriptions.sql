WITH messages AS (
    SELECT DISTINCT message_id, topic, payload, string_split(topic, '/') AS levels
    FROM broker_messages
    WHERE exchange_name IS NULL
), matches AS (
    SELECT *, unnest([
        CASE WHEN len(levels) = 3 AND levels[1] = 'sensors' AND levels[3] = 'temperature'
             THEN 'sensors/+/temperature' END,
        CASE WHEN levels[1] = 'home' THEN 'home/#' END,
        CASE WHEN len(levels) = 3 AND levels[1] = 'home' AND levels[3] = 'status' THEN 'home/+/status' END,
        CASE WHEN len(levels) = 2 AND levels[1] = 'alerts' THEN 'alerts/+' END]) AS topic_filter
    FROM messages
)
SELECT topic_filter, message_id, topic, levels[2] AS second_level, payload FROM matches WHERE topic_filter IS NOT NULL
