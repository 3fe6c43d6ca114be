SELECT sensor_id, timestamp, room_key, temperature, humidity, co2_ppm, partition_date
FROM fact
WHERE timestamp >= (SELECT max(timestamp) FROM fact) - INTERVAL 24 HOURS
  AND timestamp <= (SELECT max(timestamp) FROM fact)
