SELECT event_time::DATE AS event_date,
       count(*) AS event_count,
       min(event_time) AS first_time,
       max(event_time) AS last_time,
       coalesce(sum(duration_sec), 0)::BIGINT AS total_duration,
       coalesce(sum(strlen(page_url)), 0)::BIGINT AS url_bytes,
       coalesce(sum(strlen(search_text)), 0)::BIGINT AS search_bytes,
       count(*) FILTER (referrer IS NULL) AS null_referrers,
       count(*) FILTER (referrer = '') AS empty_referrers
FROM (SELECT DISTINCT * FROM web_events)
GROUP BY ALL
