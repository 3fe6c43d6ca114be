SELECT building, avg(temperature) AS avg_temperature FROM bronze
WHERE building IS NOT NULL GROUP BY 1
