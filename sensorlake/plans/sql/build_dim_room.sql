SELECT * FROM dim_room
