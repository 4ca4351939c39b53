WITH points AS (
    SELECT ts, val, tags,
           coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], ','), '')
               AS series
    FROM metric_samples
    WHERE metric_name = 'cpu_usage_percent' AND op = 'sample' AND isfinite(val)
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY series, ts)
), covered AS (
    SELECT *, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + to_minutes(unnest(generate_series(1, 5))) AS step_ts
    FROM points
)
SELECT series, step_ts, max(ts) AS sample_ts, arg_max(val, ts) AS val,
       step_ts = max(step_ts) OVER (PARTITION BY series) AS is_latest
FROM covered
WHERE tags['env'] = 'prod' AND regexp_full_match(tags['zone'], '(east|west)-.*')
GROUP BY series, step_ts
