SELECT row_number() OVER (ORDER BY count(DISTINCT event_id) DESC, page_url)::INT AS page_rank,
       page_url,
       count(DISTINCT event_id) AS view_count,
       count(DISTINCT user_id) AS visitor_count
FROM web_events
WHERE event_type = 'pageview' AND page_url IS NOT NULL
GROUP BY page_url
QUALIFY page_rank <= 5
