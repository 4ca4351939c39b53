WITH patches AS (
    SELECT product_id,
           arg_max(product_name, seq) FILTER ('product_name' IN set_fields) AS new_name,
           arg_max(category, seq) FILTER ('category' IN set_fields) AS new_category,
           arg_max(price, seq) FILTER ('price' IN set_fields) AS new_price,
           arg_max(stock, seq) FILTER ('stock' IN set_fields) AS new_stock
    FROM product_writes
    WHERE op = 'update'
    GROUP BY product_id
)
SELECT product_id, coalesce(new_name, product_name) AS product_name, coalesce(new_category, category) AS category,
       coalesce(new_price, price) AS price, coalesce(new_stock, stock) AS stock
FROM products LEFT JOIN patches USING (product_id)
