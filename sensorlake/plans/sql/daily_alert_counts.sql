SELECT partition_date, dim_building AS building,
       count(*) FILTER (WHERE alert_key = 2) AS warning_count,
       count(*) FILTER (WHERE alert_key = 3) AS critical_count, count(*) AS reading_count
FROM fact_rooms WHERE dim_building IS NOT NULL GROUP BY 1, 2
