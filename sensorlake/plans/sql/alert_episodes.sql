WITH b AS (
  SELECT *, CASE WHEN alert_status <> 'NORMAL'
                  AND NOT coalesce(lag(alert_status <> 'NORMAL') OVER (PARTITION BY sensor_id ORDER BY timestamp), false)
                 THEN 1 ELSE 0 END AS begins
  FROM silver WHERE sensor_id IS NOT NULL),
r AS (
  SELECT *, sum(begins) OVER (PARTITION BY sensor_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS episode_id
  FROM b)
SELECT sensor_id, min(room_id) AS room_id, episode_id::BIGINT AS episode_id,
       min(timestamp) AS episode_start, max(timestamp) AS episode_end,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 60000000.0 AS duration_minutes,
       count(*) AS reading_count,
       CASE WHEN bool_or(alert_status = 'CRITICAL') THEN 'CRITICAL' ELSE 'WARNING' END AS worst_status,
       max(temperature) AS peak_temperature, max(co2_ppm) AS peak_co2_ppm
FROM r WHERE alert_status <> 'NORMAL'
GROUP BY sensor_id, episode_id
