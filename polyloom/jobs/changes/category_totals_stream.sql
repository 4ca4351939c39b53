WITH states AS (
    SELECT product_id, NULL::DATE AS day, true AS present, category, price, stock FROM products
    UNION ALL
    SELECT product_id, CAST(ts AS DATE), op <> 'delete', category, price, stock
    FROM product_writes
    WHERE op IN ('insert', 'replace', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product_id, CAST(ts AS DATE) ORDER BY seq DESC) = 1
), stays AS (
    SELECT *, lead(day) OVER history IS NULL AS is_last,
           coalesce(lag(present) OVER history, false) AND lag(category) OVER history IS NOT DISTINCT FROM category AS was,
           lead(present) OVER history AND lead(category) OVER history IS NOT DISTINCT FROM category AS remains
    FROM states
    WINDOW history AS (PARTITION BY product_id ORDER BY day NULLS FIRST)
)
SELECT category,
       count(*) FILTER (is_last) AS product_count,
       CAST(coalesce(sum(stock) FILTER (is_last), 0) AS BIGINT) AS total_stock,
       CAST(coalesce(sum(CAST(price AS DECIMAL(28, 2)) * stock) FILTER (is_last), 0) AS DECIMAL(38, 2)) AS stock_value,
       max(price) FILTER (is_last) AS max_price,
       count(*) FILTER (day IS NOT NULL AND NOT was) AS entered_count,
       count(*) FILTER (NOT is_last AND NOT remains) AS left_count
FROM stays
WHERE present
GROUP BY category
