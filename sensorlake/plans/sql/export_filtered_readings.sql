SELECT ingest_seq, sensor_id, timestamp, room_id, building, temperature, humidity, co2_ppm,
       alert_status, alert_details, thermal_comfort, date_str
FROM bronze WHERE building IN ('Paviliun Ébano', 'Gedung Flamboyan')
