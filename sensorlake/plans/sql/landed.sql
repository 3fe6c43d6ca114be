SELECT r.ingest_seq, r.received_at, r.timestamp, r.room_id,
       CASE WHEN isnan(r.temperature) THEN NULL ELSE r.temperature END AS temperature,
       CASE WHEN isnan(r.humidity) THEN NULL ELSE r.humidity END AS humidity,
       r.co2_ppm, r.light_lux, r.occupancy_count,
       v.room_name, v.building, v.floor, v.room_type, v.room_capacity, v.valid_from,
       coalesce(v.room_type = 'Storage', false) AS is_storage
FROM readings r
LEFT JOIN versions v
  ON r.room_id = v.room_id AND v.valid_from <= r.timestamp
 AND (v.valid_to IS NULL OR r.timestamp < v.valid_to)
