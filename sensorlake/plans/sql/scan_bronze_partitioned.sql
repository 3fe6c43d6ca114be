SELECT ingest_seq, sensor_id, timestamp, room_id, temperature, alert_status, date, date_str FROM bronze
