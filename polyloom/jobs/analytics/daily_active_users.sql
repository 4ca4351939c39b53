SELECT event_time::DATE AS event_date,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'pageview') AS pageview_count,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions,
       avg(duration_sec) AS avg_duration
FROM (SELECT DISTINCT * FROM web_events)
GROUP BY ALL
