WITH counted AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTES, timestamp) AS window_start FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY producer_run, event_id ORDER BY received_at) AS k
      FROM room_events) WHERE k = 1)
  WHERE received_at < time_bucket(INTERVAL 10 MINUTES, timestamp) + INTERVAL 20 MINUTES)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, room_id,
       CASE WHEN count(temperature) > 0 THEN round_even(sum(round_even(temperature * 100, 0)) / count(temperature), 0) / 100 END AS temperature, CASE WHEN count(humidity) > 0 THEN round_even(sum(round_even(humidity * 100, 0)) / count(humidity), 0) / 100 END AS humidity, CASE WHEN count(co2_ppm) > 0 THEN round_even(sum(round_even(co2_ppm * 100, 0)) / count(co2_ppm), 0) / 100 END AS co2_ppm,
       CASE WHEN count(occupancy_count) > 0 THEN round_even(sum(round_even(occupancy_count * 100, 0)) / count(occupancy_count), 0) / 100 END AS occupancy_count, count(*) AS event_count
FROM counted GROUP BY window_start, room_id
