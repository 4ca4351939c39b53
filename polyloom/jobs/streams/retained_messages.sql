SELECT topic, message_id, ts, payload
FROM broker_messages
WHERE retain
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY message_id DESC) = 1 AND payload <> ''
