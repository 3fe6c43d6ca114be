SELECT *, lead(valid_from) OVER (PARTITION BY room_id ORDER BY valid_from) AS valid_to
FROM rooms
