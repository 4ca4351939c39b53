WITH totals AS (
    SELECT order_time::DATE AS sale_date, country, sum(total) AS revenue, count(*) AS order_count
    FROM shop_orders
    WHERE total IS NOT NULL
    GROUP BY ALL
)
SELECT sale_date,
       row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC, country NULLS LAST)::INT AS country_rank,
       country, revenue, order_count
FROM totals
QUALIFY country_rank <= 5
