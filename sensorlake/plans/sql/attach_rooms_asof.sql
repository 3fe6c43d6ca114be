SELECT ingest_seq, timestamp, room_id, room_name, building, floor, room_type, room_capacity, valid_from
FROM landed
