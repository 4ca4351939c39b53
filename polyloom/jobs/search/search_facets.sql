WITH hits AS (
    SELECT *, floor(price / 50)::BIGINT * 50 AS price_floor
    FROM products
    WHERE stock > 0 AND rating >= 4 AND NOT isnan(rating)
), members AS (
    SELECT 'category' AS facet, category AS bucket, product_id, price FROM hits
    UNION SELECT 'brand', brand, product_id, price FROM hits
    UNION SELECT 'tag', unnest(tags), product_id, price FROM hits
    UNION SELECT 'price_range',
                 CASE WHEN price < 50 THEN 'under_50' WHEN price < 100 THEN '50_to_100'
                      WHEN price >= 100 THEN '100_up' END,
                 product_id, price FROM hits
    UNION SELECT 'price_range', unnest(['under_50', '50_to_100', '100_up']), NULL, NULL
    UNION SELECT 'price_histogram', price_floor::VARCHAR, product_id, price FROM hits
    UNION SELECT 'price_histogram', unnest(generate_series(min(price_floor), max(price_floor), 50))::VARCHAR, NULL, NULL
          FROM hits
)
SELECT facet, bucket, count(product_id) AS hit_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM members
WHERE bucket IS NOT NULL
GROUP BY facet, bucket
QUALIFY facet NOT IN ('category', 'brand')
     OR row_number() OVER (PARTITION BY facet ORDER BY hit_count DESC, bucket) <= 10
