SELECT * FROM room_events
