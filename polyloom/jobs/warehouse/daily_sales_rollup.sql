SELECT order_time::DATE AS sale_date, country, payment_method,
       count(*) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(total), 0) AS total_revenue
FROM shop_orders
GROUP BY ALL
