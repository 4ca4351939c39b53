WITH objects AS (
    SELECT product_id, category, specs, count(*) OVER (PARTITION BY category) AS object_count
    FROM products
    WHERE json_valid(specs) AND ltrim(specs) LIKE '{%'
), fields AS (
    SELECT category, object_count, entry.key AS field_name, entry.type
    FROM objects, LATERAL json_each(specs) AS entry
    QUALIFY row_number() OVER (PARTITION BY product_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT category, field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(*) AS product_count,
       count(*) / max(object_count) AS share
FROM fields
GROUP BY ALL
