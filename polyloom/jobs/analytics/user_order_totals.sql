SELECT user_id, username,
       count(order_id) AS order_count,
       sum(total) AS total_spent,
       (DATE '2025-02-01' - max(order_time)::DATE)::INT AS days_since_order,
       row_number() OVER (ORDER BY sum(total) DESC NULLS LAST, user_id) AS spend_rank
FROM user_profiles LEFT JOIN shop_orders USING (user_id)
GROUP BY user_id, username
