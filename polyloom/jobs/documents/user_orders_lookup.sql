WITH pending AS (
    SELECT user_id,
           list({'order_id': order_id, 'product_name': product_name, 'quantity': quantity, 'total': total}
                ORDER BY order_time, order_id) AS orders
    FROM shop_orders LEFT JOIN products USING (product_id)
    WHERE status = 'pending'
    GROUP BY user_id
)
SELECT user_id, username, coalesce(len(orders), 0)::INT AS order_count, coalesce(orders, []) AS pending_orders
FROM user_profiles LEFT JOIN pending USING (user_id)
