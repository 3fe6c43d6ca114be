WITH catalogue AS (
  SELECT lower(trim(building)) AS k, min(building) AS canonical
  FROM rooms WHERE building IS NOT NULL GROUP BY 1),
named AS (
  SELECT e.*, coalesce(c.canonical, trim(e.building)) AS canonical_building
  FROM room_events e LEFT JOIN catalogue c ON lower(trim(e.building)) = c.k)
SELECT canonical_building AS building, count(*) AS event_count,
       count(DISTINCT room_id) AS distinct_rooms,
       count(*) FILTER (WHERE temperature > 29 OR co2_ppm > 1200) AS warning_count,
       CASE WHEN count(temperature) > 0
            THEN round_even(sum(round_even(temperature * 100, 0)) / count(temperature), 0) / 100 END
         AS temperature_mean
FROM named GROUP BY canonical_building
