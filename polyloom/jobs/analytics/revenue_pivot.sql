SELECT country,
       sum(total) FILTER (year(order_time) = 2023) AS revenue_2023,
       sum(total) FILTER (year(order_time) = 2024) AS revenue_2024,
       sum(total) FILTER (year(order_time) = 2025) AS revenue_2025,
       sum(total) FILTER (year(order_time) NOT BETWEEN 2023 AND 2025) AS revenue_other
FROM shop_orders
GROUP BY country
