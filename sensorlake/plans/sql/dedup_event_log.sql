SELECT event_id, producer_run, timestamp, received_at, room_id, building, temperature, humidity,
       co2_ppm, occupancy_count, occupancy_pct
FROM (SELECT *, row_number() OVER (PARTITION BY producer_run, event_id ORDER BY received_at) AS k
      FROM room_events) WHERE k = 1
