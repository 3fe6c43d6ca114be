WITH on_time AS (
  SELECT * FROM readings WHERE received_at <= TIMESTAMP '2026-03-20 00:00:00'),
on_time_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY 'SENS_' || room_id || '_DHT22', timestamp
                                 ORDER BY ingest_seq) AS k
    FROM on_time) WHERE k = 1),
on_time_silver AS (
  SELECT f.ingest_seq, f.room_id, v.building, v.floor, v.room_type, v.room_capacity
  FROM on_time_first f
  LEFT JOIN versions v
    ON f.room_id = v.room_id AND v.valid_from <= f.timestamp
   AND (v.valid_to IS NULL OR f.timestamp < v.valid_to)
  WHERE f.temperature BETWEEN 15 AND 40 AND NOT isnan(f.temperature)
    AND f.humidity BETWEEN 30 AND 90 AND NOT isnan(f.humidity)
    AND f.co2_ppm BETWEEN 350 AND 3000),
stored AS (
  SELECT room_id, building, floor, room_type, room_capacity,
         row_number() OVER (ORDER BY first_seq)::BIGINT AS room_key
  FROM (SELECT room_id, building, floor, room_type, room_capacity, min(ingest_seq) AS first_seq
        FROM on_time_silver GROUP BY ALL)),
seen AS (
  SELECT room_id, building, floor, room_type, room_capacity, min(ingest_seq) AS first_seq
  FROM silver GROUP BY ALL),
fresh AS (
  SELECT * FROM seen t WHERE NOT EXISTS (
    SELECT 1 FROM stored s
    WHERE s.room_id IS NOT DISTINCT FROM t.room_id AND s.building IS NOT DISTINCT FROM t.building
      AND s.floor IS NOT DISTINCT FROM t.floor AND s.room_type IS NOT DISTINCT FROM t.room_type
      AND s.room_capacity IS NOT DISTINCT FROM t.room_capacity)),
merged AS (
  SELECT * FROM stored
  UNION ALL
  SELECT room_id, building, floor, room_type, room_capacity,
         (SELECT coalesce(max(room_key), 0) FROM stored) + row_number() OVER (ORDER BY first_seq)
  FROM fresh),
affected AS (
  SELECT DISTINCT CAST(timestamp AS DATE) AS d
  FROM readings WHERE received_at > TIMESTAMP '2026-03-20 00:00:00')
SELECT s.sensor_id, s.timestamp, strftime(s.timestamp, '%Y%m%d%H')::BIGINT AS time_key, m.room_key,
       CASE s.alert_status WHEN 'NORMAL' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'CRITICAL' THEN 3 END::BIGINT
         AS alert_key,
       s.temperature, s.humidity, s.co2_ppm, s.energy_efficiency,
       CAST(s.timestamp AS DATE) AS partition_date
FROM silver s LEFT JOIN merged m ON s.room_id = m.room_id
WHERE CAST(s.timestamp AS DATE) IN (SELECT d FROM affected)
