SELECT date_trunc('quarter', order_time) AS bucket, isodow(order_time)::INT AS weekday,
       count(*) AS order_count, sum(total) AS revenue,
       count(*) FILTER (status = 'cancelled') / count(*) AS cancelled_share
FROM shop_orders
GROUP BY ALL
