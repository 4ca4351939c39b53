WITH means AS (
    SELECT sensor_id, epoch_us(ts) // 600000000 AS slot, count(*) AS n,
           avg(temperature) FILTER (isfinite(temperature)) AS t,
           avg(humidity) FILTER (isfinite(humidity)) AS h
    FROM sensor_data
    WHERE sensor_id IS NOT NULL
      AND ts >= TIMESTAMPTZ '2024-12-18 00:00:00+00' AND ts < TIMESTAMPTZ '2025-02-01 00:00:00+00'
    GROUP BY ALL
), grid AS (
    SELECT sensor_id, unnest(generate_series(min(slot), max(slot))) AS slot FROM means GROUP BY sensor_id
), around AS (
    SELECT *,
           last_value(t IGNORE NULLS) OVER back AS t0, max(slot) FILTER (t IS NOT NULL) OVER back AS t0_slot,
           last_value(t IGNORE NULLS) OVER ahead AS t1, min(slot) FILTER (t IS NOT NULL) OVER ahead AS t1_slot,
           last_value(h IGNORE NULLS) OVER back AS h0, max(slot) FILTER (h IS NOT NULL) OVER back AS h0_slot,
           last_value(h IGNORE NULLS) OVER ahead AS h1, min(slot) FILTER (h IS NOT NULL) OVER ahead AS h1_slot
    FROM grid LEFT JOIN means USING (sensor_id, slot)
    WINDOW back AS (PARTITION BY sensor_id ORDER BY slot), ahead AS (PARTITION BY sensor_id ORDER BY slot DESC)
)
SELECT sensor_id, to_timestamp(slot * 600) AS bucket, coalesce(n, 0) AS reading_count,
       t AS temp_avg, t0 AS temp_locf,
       coalesce(t, t0 + (t1 - t0) * (slot - t0_slot) / (t1_slot - t0_slot)) AS temp_linear,
       h AS humidity_avg, h0 AS humidity_locf,
       coalesce(h, h0 + (h1 - h0) * (slot - h0_slot) / (h1_slot - h0_slot)) AS humidity_linear
FROM around
