SELECT 'raw' AS layer, 30::BIGINT AS retention_days,
       count(*) FILTER (WHERE CAST(timestamp AS DATE) >= DATE '2026-04-15' - 30) AS rows_kept,
       count(*) FILTER (WHERE NOT (CAST(timestamp AS DATE) >= DATE '2026-04-15' - 30)) AS rows_removed
FROM readings
UNION ALL
SELECT 'bronze', 90, count(*) FILTER (WHERE CAST(date_str AS DATE) >= DATE '2026-04-15' - 90),
       count(*) FILTER (WHERE NOT (CAST(date_str AS DATE) >= DATE '2026-04-15' - 90))
FROM bronze
UNION ALL
SELECT 'silver', 365, count(*) FILTER (WHERE date >= DATE '2026-04-15' - 365),
       count(*) FILTER (WHERE NOT (date >= DATE '2026-04-15' - 365))
FROM silver
UNION ALL
SELECT 'gold', 1095, count(*) FILTER (WHERE partition_date >= DATE '2026-04-15' - 1095),
       count(*) FILTER (WHERE NOT (partition_date >= DATE '2026-04-15' - 1095))
FROM fact
