WITH flags AS (
  SELECT coalesce(NOT (temperature BETWEEN 20 AND 30), false) AS t_out,
         coalesce(NOT (humidity BETWEEN 40 AND 75), false) AS h_out,
         coalesce(NOT (co2_ppm BETWEEN 400 AND 1800), false) AS c_out,
         coalesce(co2_ppm > 1500, false) AS c_high,
         temperature IS NULL AS t_miss, humidity IS NULL AS h_miss, co2_ppm IS NULL AS c_miss,
         row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY ingest_seq) > 1 AS dup
  FROM bronze),
counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE t_out) AS temperature_outside_20_30,
         count(*) FILTER (WHERE h_out) AS humidity_outside_40_75,
         count(*) FILTER (WHERE c_out) AS co2_outside_400_1800,
         count(*) FILTER (WHERE c_high) AS co2_above_1500,
         count(*) FILTER (WHERE dup) AS duplicate_rows,
         count(*) FILTER (WHERE t_miss) AS missing_temperature,
         count(*) FILTER (WHERE h_miss) AS missing_humidity,
         count(*) FILTER (WHERE c_miss) AS missing_co2_ppm,
         count(*) FILTER (WHERE t_out OR h_out OR c_out OR c_high OR dup OR t_miss OR h_miss OR c_miss)
           AS all_checks
  FROM flags),
rows AS (
  UNPIVOT (SELECT * EXCLUDE (n) FROM counts) ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
SELECT check_name, failed_rows::BIGINT AS failed_rows,
       100.0 * failed_rows / (SELECT n FROM counts) AS failed_pct,
       CASE WHEN check_name LIKE 'missing_%' THEN 100.0 * failed_rows / (SELECT n FROM counts) <= 1 END
         AS within_limit,
       CASE WHEN check_name = 'all_checks' THEN 100 - 100.0 * failed_rows / (SELECT n FROM counts) END
         AS quality_score
FROM rows
