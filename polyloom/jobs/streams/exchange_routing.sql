WITH routed AS (
    SELECT *, list_distinct(CASE exchange_name
        WHEN 'app_events' THEN [
            CASE WHEN regexp_full_match(topic, 'events\.[^.]*') THEN 'simple_events' END,
            CASE WHEN split_part(topic, '.', 1) = 'events' THEN 'audit' END,
            CASE WHEN regexp_full_match(topic, 'customers\.[^.]*') THEN 'audit' END,
            CASE WHEN split_part(topic, '.', -1) = 'critical' THEN 'pager' END]
        WHEN 'tasks' THEN [CASE WHEN topic = 'email' THEN 'mailer' END]
        WHEN 'notifications' THEN ['push', 'audit']
        WHEN 'logs' THEN [CASE WHEN headers['level'] = 'error' THEN 'error_logs' END]
    END) AS queues
    FROM broker_messages
    WHERE exchange_name IS NOT NULL
)
SELECT DISTINCT message_id, unnest(CASE WHEN len(queues) > 0 THEN queues ELSE [NULL] END) AS queue_name,
       exchange_name, topic
FROM routed
