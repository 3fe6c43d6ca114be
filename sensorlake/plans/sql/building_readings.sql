SELECT ingest_seq, building, room_id, timestamp, temperature, humidity, co2_ppm, alert_status
FROM bronze WHERE building IN ('Paviliun Ébano', 'Gedung Flamboyan')
