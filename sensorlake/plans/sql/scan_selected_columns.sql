SELECT 'csv' AS format, ingest_seq, temperature FROM readings
UNION ALL SELECT 'json', ingest_seq, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END FROM readings
UNION ALL SELECT 'parquet', ingest_seq, temperature FROM readings
