SELECT date_trunc('hour', ts) AS bucket, sensor_id, count(*) AS reading_count,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temp,
       avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity,
       avg(pressure) FILTER (isfinite(pressure)) AS avg_pressure,
       max(temperature) FILTER (isfinite(temperature)) AS max_temp,
       min(temperature) FILTER (isfinite(temperature)) AS min_temp
FROM sensor_data
WHERE received_at < TIMESTAMPTZ '2025-01-29 00:00:00+00'
   OR (ts >= TIMESTAMPTZ '2025-01-29 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-31 23:00:00+00')
GROUP BY ALL
