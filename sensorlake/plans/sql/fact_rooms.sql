SELECT f.*, d.building AS dim_building, d.room_id AS dim_room_id, d.room_type AS dim_room_type
FROM fact f LEFT JOIN dim_room d ON f.room_key = d.room_key
