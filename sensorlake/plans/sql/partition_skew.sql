SELECT partition_date, count(*) AS row_count, count(*) / avg(count(*)) OVER () AS ratio_to_mean
FROM fact GROUP BY 1
