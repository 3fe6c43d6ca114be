SELECT 'EVT_' || lpad((row_number() OVER (ORDER BY ingest_seq) - 1)::VARCHAR, 6, '0') AS event_id,
       ingest_seq,
       strftime(timestamp, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(timestamp) % 1000000 <> 0 THEN strftime(timestamp, '.%f') ELSE '' END
         AS timestamp_text
FROM readings
