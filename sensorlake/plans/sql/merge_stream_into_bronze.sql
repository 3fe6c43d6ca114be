WITH stream_readings AS (
  SELECT NULL::BIGINT AS ingest_seq, received_at, timestamp, room_id, temperature, humidity,
         co2_ppm, NULL::BIGINT AS light_lux, occupancy_count, producer_run
  FROM unique_events),
both_rows AS (
  SELECT 0 AS src, ingest_seq, received_at, NULL::BIGINT AS producer_run, timestamp, room_id, temperature,
         humidity, co2_ppm, light_lux, occupancy_count FROM readings
  UNION ALL
  SELECT 1, ingest_seq, received_at, producer_run, timestamp, room_id, temperature, humidity,
         co2_ppm, light_lux, occupancy_count FROM stream_readings),
attached AS (
  SELECT b.*, v.building, v.room_type,
         coalesce(v.room_type = 'Storage', false) AS is_storage,
         CASE WHEN isnan(b.temperature) THEN NULL ELSE b.temperature END AS t,
         CASE WHEN isnan(b.humidity) THEN NULL ELSE b.humidity END AS h
  FROM both_rows b LEFT JOIN versions v
    ON b.room_id = v.room_id AND v.valid_from <= b.timestamp
   AND (v.valid_to IS NULL OR b.timestamp < v.valid_to)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY 'SENS_' || room_id || '_DHT22', timestamp
                               ORDER BY src, ingest_seq, received_at, producer_run) AS k
  FROM attached)
SELECT CASE src WHEN 0 THEN 'batch' ELSE 'stream' END AS source, ingest_seq,
       'SENS_' || room_id || '_DHT22' AS sensor_id, timestamp, room_id, building,
       t AS temperature, h AS humidity, co2_ppm, light_lux, occupancy_count,
       CASE WHEN t > 29 OR t < 18 OR co2_ppm > 1500 THEN 'CRITICAL'
            WHEN (CASE WHEN is_storage THEN t > 23 OR h > 50 OR co2_ppm > 600
                       ELSE t > 27 OR h > 70 OR co2_ppm > 1200 END)
            THEN 'WARNING' ELSE 'NORMAL' END AS alert_status
FROM ranked WHERE k = 1
