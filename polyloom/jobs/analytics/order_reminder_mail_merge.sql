WITH owed AS (
    SELECT user_id, count(*) AS order_count, coalesce(sum(total), 0) AS amount
    FROM shop_orders
    WHERE status = 'pending'
    GROUP BY user_id
), addressed AS (
    SELECT *, trim(CASE WHEN regexp_matches(email, '<[^>]*>') THEN regexp_extract(email, '<([^>]*)>', 1)
                        ELSE email END, ' ') AS bare
    FROM user_profiles JOIN owed USING (user_id)
)
SELECT user_id,
       bare AS address,
       coalesce(regexp_full_match(bare, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS valid,
       order_count,
       amount,
       CASE WHEN valid THEN 'Dear ' || coalesce(full_name, username) || ', you have ' || order_count
                            || ' pending orders. Total: $' || amount || '.' END AS body
FROM addressed
