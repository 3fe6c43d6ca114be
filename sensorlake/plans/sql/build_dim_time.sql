SELECT DISTINCT strftime(date_trunc('hour', timestamp), '%Y%m%d%H')::BIGINT AS time_key,
       CAST(timestamp AS DATE) AS date, hour(timestamp)::BIGINT AS hour,
       dayname(timestamp) AS day_of_week, isodow(timestamp) >= 6 AS is_weekend
FROM silver
