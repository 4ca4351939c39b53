SELECT date_trunc('hour', ts) AS bucket, count(*) AS value_count,
       quantile_cont(temperature, 0.5) AS median_temp, quantile_cont(temperature, 0.95) AS p95_temp
FROM sensor_data
WHERE isfinite(temperature)
GROUP BY ALL
