SELECT s.*, d.room_key
FROM silver s LEFT JOIN dim_room d ON s.room_id = d.room_id
