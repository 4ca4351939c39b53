WITH cells AS (
    SELECT unnest(['quantity', 'price', 'total']) AS column_name,
           unnest([quantity::DOUBLE, price::DOUBLE, total::DOUBLE]) AS x,
           order_id
    FROM shop_orders
)
SELECT column_name,
       count(x) AS value_count, count(order_id) - count(x) AS null_count,
       avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (VALUES ('quantity'), ('price'), ('total')) AS profiled(column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
