SELECT ingest_seq, room_type, room_capacity, occupancy_pct, ac_status FROM bronze
