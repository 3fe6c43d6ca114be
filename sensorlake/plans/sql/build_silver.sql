SELECT ingest_seq, sensor_id, timestamp, room_id, room_name, building, floor, room_type,
       temperature, humidity, co2_ppm, light_lux, occupancy_count, room_capacity, occupancy_pct,
       ac_status, alert_status, alert_details, thermal_comfort, energy_efficiency, day_of_week,
       is_weekend, date, hour, date_str, air_quality,
       (SELECT max(received_at) FROM readings) AS processed_at, data_quality_score
FROM silver
