SELECT room_id, timestamp,
       CASE WHEN room_id IS NULL THEN temperature ELSE last_value(temperature IGNORE NULLS) OVER w END AS temperature,
       CASE WHEN room_id IS NULL THEN humidity ELSE last_value(humidity IGNORE NULLS) OVER w END AS humidity,
       CASE WHEN room_id IS NULL THEN co2_ppm ELSE last_value(co2_ppm IGNORE NULLS) OVER w END AS co2_ppm
FROM first_readings
WINDOW w AS (PARTITION BY room_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
