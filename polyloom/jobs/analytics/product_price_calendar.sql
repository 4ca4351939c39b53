WITH days AS (
    SELECT product_id, DATE '2025-01-01' + unnest(range(31))::INT AS sale_date FROM products
), sales AS (
    SELECT product_id, (order_time AT TIME ZONE 'UTC')::DATE AS sale_date, count(*) AS n, avg(price) AS avg_price
    FROM shop_orders
    GROUP BY ALL
), around AS (
    SELECT *,
           last_value(avg_price IGNORE NULLS) OVER back AS price_before,
           last_value(avg_price IGNORE NULLS) OVER ahead AS price_after,
           max(sale_date) FILTER (avg_price IS NOT NULL) OVER back AS day_before,
           min(sale_date) FILTER (avg_price IS NOT NULL) OVER ahead AS day_after
    FROM days LEFT JOIN sales USING (product_id, sale_date)
    WINDOW back AS (PARTITION BY product_id ORDER BY sale_date),
           ahead AS (PARTITION BY product_id ORDER BY sale_date DESC)
)
SELECT product_id, sale_date, coalesce(n, 0) AS order_count, avg_price, price_before AS price_locf,
       coalesce(avg_price,
                price_before + (price_after - price_before) * (sale_date - day_before) / (day_after - day_before))
           AS price_linear
FROM around
