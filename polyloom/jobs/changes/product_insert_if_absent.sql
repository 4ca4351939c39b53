SELECT product_id, product_name, category, price, stock, false AS inserted FROM products
UNION ALL
SELECT product_id, product_name, category, price, stock, true
FROM product_writes ANTI JOIN products USING (product_id)
WHERE op = 'insert'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1
