SELECT ingest_seq, sensor_id, timestamp, temperature, humidity, co2_ppm, reasons FROM (
  SELECT *, nullif(concat_ws(',',
           CASE WHEN timestamp IS NULL OR sensor_id IS NULL THEN 'missing_key' END,
           CASE WHEN row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY ingest_seq) > 1
                THEN 'duplicate' END,
           CASE WHEN NOT coalesce(temperature BETWEEN 15 AND 40 AND humidity BETWEEN 30 AND 90
                                  AND co2_ppm BETWEEN 350 AND 3000, false)
                THEN 'out_of_range' END), '') AS reasons
  FROM bronze)
WHERE reasons IS NOT NULL
