SELECT reading_id, sensor_id, ts, temperature, humidity, pressure
FROM sensor_data
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
