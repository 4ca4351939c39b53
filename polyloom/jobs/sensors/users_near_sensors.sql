WITH sensors AS (
    SELECT sensor_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM sensor_data
    WHERE sensor_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) = 1
), homes AS (
    SELECT user_id, radians(address.lat) AS lat, radians(address.lon) AS lon
    FROM user_profiles
    WHERE address.lat BETWEEN -90 AND 90 AND address.lon BETWEEN -180 AND 180
), nearby AS (
    SELECT sensor_id, user_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin((h.lat - s.lat) / 2) ** 2 + cos(h.lat) * cos(s.lat) * sin((h.lon - s.lon) / 2) ** 2))) AS metres
    FROM sensors s JOIN homes h ON h.lat BETWEEN s.lat - 0.001 AND s.lat + 0.001
    WHERE metres <= 5000
)
SELECT sensor_id, count(user_id) AS user_count,
       first(user_id ORDER BY round(metres, 3), user_id) AS nearest_user_id,
       first(metres ORDER BY round(metres, 3), user_id) AS nearest_m
FROM sensors LEFT JOIN nearby USING (sensor_id)
GROUP BY sensor_id
