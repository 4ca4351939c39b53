SELECT 'email_not_null' AS rule_name, user_id AS row_id, email AS bad_value FROM user_profiles WHERE email IS NULL
UNION ALL
SELECT 'email_unique', user_id, email FROM user_profiles QUALIFY count(email) OVER (PARTITION BY email) > 1
UNION ALL
SELECT 'product_name_unique', product_id, product_name
FROM products
QUALIFY count(*) OVER (PARTITION BY product_name) > 1
UNION ALL
SELECT 'order_user_exists', order_id, user_id::VARCHAR
FROM shop_orders ANTI JOIN user_profiles USING (user_id)
WHERE user_id IS NOT NULL
UNION ALL
SELECT 'order_product_exists', order_id, product_id::VARCHAR
FROM shop_orders ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
