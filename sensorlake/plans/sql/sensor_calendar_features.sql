SELECT ingest_seq, 'SENS_' || room_id || '_DHT22' AS sensor_id, dayname(timestamp) AS day_of_week,
       CASE WHEN isodow(timestamp) >= 6 THEN 'Yes' ELSE 'No' END AS is_weekend,
       strftime(timestamp, '%Y-%m-%d') AS date, hour(timestamp)::BIGINT AS hour,
       strftime(timestamp, '%Y%m%d%H')::BIGINT AS time_key, date_trunc('hour', timestamp) AS hour_start
FROM readings
