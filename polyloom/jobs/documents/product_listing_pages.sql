WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY price DESC NULLS LAST, product_name, product_id) AS place FROM products
)
SELECT CASE WHEN place <= 30 THEN 'offset' ELSE 'cursor' END AS paging,
       ((place - 1) % 10 + 1)::INT AS row_no,
       product_id, product_name, price
FROM listed
WHERE place BETWEEN 21 AND 40
