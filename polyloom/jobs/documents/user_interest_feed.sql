WITH shared AS (
    SELECT user_id, product_id, product_name, created_at, list(DISTINCT tag ORDER BY tag) AS shared_tags
    FROM (SELECT user_id, unnest(tags) AS tag FROM user_profiles)
    JOIN (SELECT product_id, product_name, created_at, unnest(tags) AS tag FROM products) USING (tag)
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, product_id) AS feed_position,
       product_id, product_name, created_at, shared_tags
FROM shared
QUALIFY feed_position <= 10
