SELECT topic, ts::DATE AS message_date,
       count(*) AS message_count,
       count(*) FILTER (json_valid(payload) AND regexp_matches(payload, '^\s*\{')) AS json_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(message_id) AS first_id,
       max(message_id) AS last_id
FROM (SELECT DISTINCT message_id, ts, topic, payload FROM broker_messages)
GROUP BY ALL
