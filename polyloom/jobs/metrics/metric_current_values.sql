SELECT coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], ','), '')
               AS series,
       ts, val
FROM metric_samples
WHERE metric_name = 'cpu_usage_percent' AND op = 'sample' AND isfinite(val)
QUALIFY row_number() OVER (PARTITION BY series ORDER BY ts DESC, sample_id DESC) = 1
