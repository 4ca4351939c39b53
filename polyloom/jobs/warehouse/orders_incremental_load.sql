WITH runs(cut_off) AS (
    VALUES (TIMESTAMPTZ '2025-01-01 00:00:00+00'),
           (TIMESTAMPTZ '2025-01-31 22:00:00+00'),
           (TIMESTAMPTZ '2025-01-31 23:00:00+00')
)
SELECT order_id, order_time, user_id, product_id, quantity, total, status, min(cut_off) AS loaded_by
FROM shop_orders JOIN runs ON order_time < cut_off
GROUP BY ALL
