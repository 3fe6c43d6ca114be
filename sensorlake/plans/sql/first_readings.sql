SELECT ingest_seq, received_at, timestamp, room_id,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       co2_ppm, light_lux, occupancy_count
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, timestamp ORDER BY ingest_seq) AS k
      FROM readings) WHERE k = 1
