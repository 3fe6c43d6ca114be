SELECT sensor_id, gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM (SELECT sensor_id, timestamp, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_start
      FROM silver WHERE sensor_id IS NOT NULL)
WHERE gap_start IS NOT NULL AND epoch_us(timestamp) - epoch_us(gap_start) >= 300000000
