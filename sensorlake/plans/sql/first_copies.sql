SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY ingest_seq) AS copy_rank
  FROM bronze) WHERE copy_rank = 1
