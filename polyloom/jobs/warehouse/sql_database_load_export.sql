SELECT order_id, full_name, email, order_time, total
FROM shop_orders JOIN user_profiles USING (user_id)
WHERE shop_orders.status = 'completed'
