WITH points AS (
    SELECT ts, val, tags,
           coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], ','), '')
               AS series
    FROM metric_samples
    WHERE metric_name = 'cpu_usage_percent' AND op = 'sample' AND isfinite(val)
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY series, ts)
), covered AS (
    SELECT *, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + to_minutes(unnest(generate_series(1, 60))) AS step_ts
    FROM points
)
SELECT series, step_ts, count(*) AS sample_count, avg(val) AS avg_value, max(val) AS max_value,
       avg(avg(val)) OVER (PARTITION BY step_ts, tags['env']) AS env_avg
FROM covered
GROUP BY series, tags['env'], step_ts
