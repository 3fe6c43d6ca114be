SELECT row_number() OVER (ORDER BY ingest_seq)::BIGINT AS row_number, ingest_seq, sensor_id,
       timestamp, room_id, temperature, humidity, co2_ppm, alert_status
FROM bronze ORDER BY ingest_seq LIMIT 10
