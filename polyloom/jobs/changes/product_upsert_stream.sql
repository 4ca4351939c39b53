WITH winners AS (
    SELECT *
    FROM product_writes
    WHERE op IN ('insert', 'replace', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
)
SELECT product_id, product_name, category, price, stock, seq AS last_seq FROM winners WHERE op <> 'delete'
UNION ALL
SELECT product_id, product_name, category, price, stock, NULL FROM products ANTI JOIN winners USING (product_id)
