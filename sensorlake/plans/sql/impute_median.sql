SELECT f.ingest_seq, f.room_id, f.timestamp,
       CASE WHEN f.temperature IS NULL AND f.room_id IS NOT NULL THEN m.t_med ELSE f.temperature END AS temperature,
       CASE WHEN f.humidity IS NULL AND f.room_id IS NOT NULL THEN m.h_med ELSE f.humidity END AS humidity,
       f.temperature IS NULL AND f.room_id IS NOT NULL AND m.t_med IS NOT NULL AS temperature_imputed,
       f.humidity IS NULL AND f.room_id IS NOT NULL AND m.h_med IS NOT NULL AS humidity_imputed
FROM first_readings f
LEFT JOIN (SELECT room_id, median(temperature) AS t_med, median(humidity) AS h_med
           FROM first_readings WHERE room_id IS NOT NULL GROUP BY room_id) m
  ON f.room_id = m.room_id
