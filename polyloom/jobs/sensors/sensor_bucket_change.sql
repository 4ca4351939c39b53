WITH means AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, count(*) AS reading_count,
           avg(temperature) FILTER (isfinite(temperature)) AS avg_temp,
           avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity
    FROM sensor_data
    GROUP BY ALL
)
SELECT *, avg_temp - lag(avg_temp) OVER (ORDER BY bucket) AS temp_change FROM means
