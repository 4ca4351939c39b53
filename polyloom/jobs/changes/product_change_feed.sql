WITH states AS (
    SELECT NULL::DATE AS change_date, product_id, struct_pack(product_name, category, price, stock) AS after
    FROM products
    UNION ALL
    SELECT ts::DATE, product_id, CASE WHEN op <> 'delete' THEN struct_pack(product_name, category, price, stock) END
    FROM product_writes
    WHERE op IN ('insert', 'replace', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product_id, ts::DATE ORDER BY seq DESC) = 1
), pairs AS (
    SELECT *, lag(after) OVER (PARTITION BY product_id ORDER BY change_date NULLS FIRST) AS before FROM states
)
SELECT change_date, product_id,
       CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           CASE WHEN before.category IS DISTINCT FROM after.category THEN 'category' END,
           CASE WHEN before.price IS DISTINCT FROM after.price THEN 'price' END,
           CASE WHEN before.product_name IS DISTINCT FROM after.product_name THEN 'product_name' END,
           CASE WHEN before.stock IS DISTINCT FROM after.stock THEN 'stock' END) END AS changed_fields,
       unnest(coalesce(after, before))
FROM pairs
WHERE change_date IS NOT NULL AND before IS DISTINCT FROM after
