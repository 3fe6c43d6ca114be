WITH v AS (
  SELECT 'temperature' AS measure, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS x FROM readings
  UNION ALL SELECT 'humidity', CASE WHEN isnan(humidity) THEN NULL ELSE humidity END FROM readings
  UNION ALL SELECT 'co2_ppm', co2_ppm::DOUBLE FROM readings
  UNION ALL SELECT 'light_lux', light_lux::DOUBLE FROM readings
  UNION ALL SELECT 'occupancy_count', occupancy_count::DOUBLE FROM readings)
SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM v GROUP BY measure
