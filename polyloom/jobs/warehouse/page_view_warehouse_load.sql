SELECT country,
       count(*) AS total_views,
       sum(coalesce(duration_sec, 0))::BIGINT AS total_duration,
       avg(coalesce(duration_sec, 0)) AS avg_duration
FROM (SELECT DISTINCT * FROM web_events)
WHERE event_type = 'pageview'
GROUP BY ALL
