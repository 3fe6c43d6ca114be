SELECT ingest_seq, thermal_comfort FROM bronze
