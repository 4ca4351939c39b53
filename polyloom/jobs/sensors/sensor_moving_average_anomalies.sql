SELECT reading_id, sensor_id, ts, temperature,
       avg(temperature) OVER (series ROWS 2 PRECEDING) AS moving_avg,
       CASE WHEN count(*) OVER baseline = 20 AND min(temperature) OVER baseline < max(temperature) OVER baseline
            THEN (temperature - avg(temperature) OVER baseline) / stddev_samp(temperature) OVER baseline
       END AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM sensor_data
WHERE sensor_id IS NOT NULL AND isfinite(temperature)
WINDOW series AS (PARTITION BY sensor_id ORDER BY ts, reading_id),
       baseline AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
