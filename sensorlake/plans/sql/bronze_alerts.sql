SELECT ingest_seq, alert_status, alert_details FROM bronze
