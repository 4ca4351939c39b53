WITH terms AS (
    SELECT DISTINCT product_id, unnest(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+')) AS term FROM products
), patterns(pattern) AS (
    VALUES ('*mouse*'), ('lap*'), ('?outer'), ('über*')
)
SELECT pattern, product_id, string_agg(term, ',' ORDER BY term) AS matched_terms
FROM terms JOIN patterns ON term LIKE translate(pattern, '*?', '%_')
GROUP BY ALL
