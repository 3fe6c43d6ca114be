SELECT ingest_seq, timestamp, CAST(timestamp AS DATE) AS date FROM readings
