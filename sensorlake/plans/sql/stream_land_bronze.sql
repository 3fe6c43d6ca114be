SELECT ingest_seq, sensor_id, timestamp, room_id, building, room_type, temperature, humidity,
       co2_ppm, occupancy_pct, ac_status, alert_status, thermal_comfort, energy_efficiency, date_str
FROM bronze
