SELECT ingest_seq, energy_efficiency FROM bronze
