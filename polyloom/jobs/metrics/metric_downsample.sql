WITH samples AS (
    SELECT *, unnest(['5m', '1h', '1d']) AS resolution,
           unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS width
    FROM metric_samples
    WHERE op = 'sample' AND isfinite(val)
)
SELECT resolution, metric_name, tags['instance'] AS instance, time_bucket(width, ts) AS bucket,
       count(*) AS sample_count, sum(val) AS sum_value, min(val) AS min_value, max(val) AS max_value,
       avg(val) AS avg_value
FROM samples
GROUP BY ALL
