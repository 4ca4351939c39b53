SELECT status, strftime(order_time::DATE, '%Y-%m') AS sales_month,
       count(*) AS order_count, sum(total) AS revenue, avg(total) AS avg_total
FROM shop_orders
WHERE status IN ('completed', 'shipped', 'x'' OR ''1''=''1')
GROUP BY ALL
