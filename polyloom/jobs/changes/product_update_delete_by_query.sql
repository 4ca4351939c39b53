SELECT product_id, product_name, category, round(price * 1.10, 2)::DECIMAL(12, 2) AS price, stock
FROM products
WHERE stock IS DISTINCT FROM 0 AND product_id NOT IN (SELECT product_id FROM product_writes WHERE op = 'delete')
