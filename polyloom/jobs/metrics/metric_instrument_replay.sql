WITH calls AS (
    SELECT sample_id, ts, metric_name, op,
           coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], ','), '')
               AS series,
           CASE WHEN op = 'set' THEN val ELSE coalesce(val, 1) END AS amount,
           coalesce(isfinite(amount) AND (NOT ends_with(metric_name, '_total') OR (op = 'inc' AND amount >= 0)),
                    false) AS accepted
    FROM metric_samples
    WHERE op IN ('set', 'inc', 'dec')
), stretches AS (
    SELECT *, count(*) FILTER (accepted AND op = 'set')
                  OVER (PARTITION BY metric_name, series ORDER BY ts, sample_id) AS stretch
    FROM calls
)
SELECT sample_id, metric_name, series, accepted,
       sum(CASE WHEN NOT accepted THEN 0 WHEN op = 'dec' THEN -amount ELSE amount END)
           OVER (PARTITION BY metric_name, series, stretch ORDER BY ts, sample_id) AS value_after
FROM stretches
