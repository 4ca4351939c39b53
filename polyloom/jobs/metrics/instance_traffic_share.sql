WITH points AS (
    SELECT ts, val, tags,
           coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], ','), '')
               AS series
    FROM metric_samples
    WHERE metric_name = 'http_requests_total' AND op = 'sample' AND isfinite(val)
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY series, ts)
), covered AS (
    SELECT *, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + to_minutes(unnest(generate_series(1, 5))) AS step_ts
    FROM points
), rises AS (
    SELECT *, lag(val) OVER (PARTITION BY series, step_ts ORDER BY ts) AS earlier FROM covered
), rates AS (
    SELECT step_ts, any_value(tags) AS tags,
           sum(CASE WHEN val < earlier THEN val ELSE val - earlier END)
               / ((max(epoch_us(ts)) - min(epoch_us(ts))) / 1e6) AS rate
    FROM rises
    GROUP BY series, step_ts
    HAVING count(*) > 1
)
SELECT step_ts, tags['instance'] AS instance, sum(rate) AS request_rate,
       sum(rate) / nullif(sum(sum(rate)) OVER (PARTITION BY step_ts), 0) AS share
FROM rates
GROUP BY step_ts, instance
