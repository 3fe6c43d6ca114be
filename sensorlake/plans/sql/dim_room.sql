SELECT room_id, building, floor, room_type, room_capacity,
       row_number() OVER (ORDER BY first_seq)::BIGINT AS room_key
FROM (SELECT room_id, building, floor, room_type, room_capacity, min(ingest_seq) AS first_seq
      FROM silver GROUP BY ALL)
