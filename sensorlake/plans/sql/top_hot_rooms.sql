SELECT row_number() OVER (ORDER BY high_temp_count DESC, building, room_id, room_type)::BIGINT AS rank, *
FROM (
  SELECT dim_building AS building, dim_room_id AS room_id, dim_room_type AS room_type,
         count(*) AS high_temp_count, CASE WHEN count(temperature) > 0 THEN round_even(sum(round_even(temperature * 100, 0)) / count(temperature), 0) / 100 END AS avg_temp, max(temperature) AS max_temp,
         CASE WHEN count(occupancy_count) > 0 THEN round_even(sum(round_even(occupancy_count * 100, 0)) / count(occupancy_count), 0) / 100 END AS avg_occupancy
  FROM fact_rooms
  WHERE temperature > 28 AND dim_building IS NOT NULL AND dim_room_id IS NOT NULL
    AND dim_room_type IS NOT NULL
  GROUP BY 1, 2, 3)
ORDER BY rank LIMIT 10
