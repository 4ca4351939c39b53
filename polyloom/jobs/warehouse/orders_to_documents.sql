SELECT order_id AS doc_id, order_time, user_id, product_id, quantity, price, status,
       quantity * price::DECIMAL(28, 2) AS total_price
FROM shop_orders
WHERE order_time::DATE > DATE '2025-01-01' AND total_price > 100
