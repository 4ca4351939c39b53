WITH states AS (
    SELECT product_id, product_name, category, price, stock, NULL::BIGINT AS last_seq, true AS present FROM products
    UNION ALL
    SELECT product_id, product_name, category, price, stock, seq, op <> 'delete'
    FROM product_writes
    WHERE op IN ('insert', 'replace', 'delete')
), newest AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_seq DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (present) FROM newest WHERE present AND stock > 0 AND category IS NOT NULL
