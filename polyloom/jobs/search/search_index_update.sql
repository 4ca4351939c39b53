WITH versions AS (
    SELECT product_id, product_name, NULL AS seq FROM products
    UNION ALL
    SELECT product_id, CASE WHEN op <> 'delete' THEN product_name END, seq
    FROM product_writes
    WHERE op IN ('insert', 'replace', 'delete')
), final AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT term, count(DISTINCT product_id) AS doc_count, count(*) AS total_count, min(product_id) AS first_product_id
FROM (SELECT product_id, unnest(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+')) AS term FROM final)
GROUP BY term
