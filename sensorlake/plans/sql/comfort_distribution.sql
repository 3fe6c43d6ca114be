SELECT thermal_comfort, count(*) AS reading_count,
       count(*) / sum(count(*)) OVER () AS share
FROM bronze WHERE thermal_comfort IS NOT NULL GROUP BY 1
