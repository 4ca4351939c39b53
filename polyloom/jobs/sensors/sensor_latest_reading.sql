SELECT sensor_id, reading_id, ts, temperature, humidity, pressure, site,
       count(*) FILTER (ts > TIMESTAMPTZ '2025-01-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-02-01 00:00:00+00')
           OVER (PARTITION BY sensor_id) AS readings_last_day
FROM sensor_data
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) = 1
