WITH words AS (
    SELECT product_id, 'product_name' AS field, unnest(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+')) AS term
    FROM products
    UNION ALL
    SELECT product_id, 'description', unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) FROM products
), postings AS (
    SELECT product_id, field, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY product_id, field) AS length,
           count(*) OVER (PARTITION BY field, term) AS holders
    FROM words
    GROUP BY product_id, field, term
), fields AS (
    SELECT field, count(DISTINCT product_id) AS size, count(*) / size AS mean_length FROM words GROUP BY field
), scores AS (
    SELECT product_id, field, term,
           ln(1 + (size - holders + 0.5) / (holders + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)) AS score
    FROM postings JOIN fields USING (field)
)
SELECT product_id, product_name, price, max(score) AS score
FROM scores JOIN products USING (product_id)
WHERE term = 'laptop' AND price < 1000
GROUP BY ALL
