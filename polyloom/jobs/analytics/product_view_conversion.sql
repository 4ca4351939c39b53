WITH views AS (
    SELECT DISTINCT product_id, event_id, user_id, event_time
    FROM web_events JOIN products ON regexp_extract(page_url, '^[^?#]*') = '/p/' || product_id
    WHERE event_type = 'pageview'
), viewers AS (
    SELECT product_id, user_id, min(event_time) AS first_view FROM views WHERE user_id IS NOT NULL GROUP BY ALL
), converted AS (
    SELECT product_id
    FROM viewers v
    WHERE EXISTS (
        FROM shop_orders o WHERE o.product_id = v.product_id AND o.user_id = v.user_id AND o.order_time >= first_view
    )
), counts AS (
    SELECT product_id,
           (SELECT count(*) FROM views v WHERE v.product_id = p.product_id) AS view_count,
           (SELECT count(*) FROM viewers v WHERE v.product_id = p.product_id) AS viewer_count,
           (SELECT count(*) FROM shop_orders o WHERE o.product_id = p.product_id) AS order_count,
           (SELECT count(*) FROM converted c WHERE c.product_id = p.product_id) AS converted_count
    FROM products p
)
SELECT *, converted_count / nullif(viewer_count, 0) AS conversion FROM counts
