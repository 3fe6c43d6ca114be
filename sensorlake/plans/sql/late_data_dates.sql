SELECT CAST(timestamp AS DATE) AS date, count(*) AS late_rows,
       max(epoch_us(received_at) - epoch_us(timestamp)) / 3600000000.0 AS max_delay_hours,
       min(received_at) AS first_received_late
FROM readings
WHERE epoch_us(received_at) - epoch_us(timestamp) > 3600000000
GROUP BY 1
