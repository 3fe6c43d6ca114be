SELECT ingest_seq, received_at, timestamp, room_id, temperature, humidity, co2_ppm, light_lux,
       occupancy_count
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, timestamp ORDER BY ingest_seq) AS k
      FROM readings) WHERE k = 1
