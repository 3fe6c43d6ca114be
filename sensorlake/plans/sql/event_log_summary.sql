SELECT count(*) AS total_events, count(DISTINCT room_id) AS distinct_rooms,
       count(*) FILTER (WHERE temperature > 29 OR co2_ppm > 1200) AS warning_count
FROM room_events
