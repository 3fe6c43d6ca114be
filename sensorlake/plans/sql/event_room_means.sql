SELECT room_id, CASE WHEN count(temperature) > 0 THEN round_even(sum(round_even(temperature * 100, 0)) / count(temperature), 0) / 100 END AS temperature_mean, CASE WHEN count(humidity) > 0 THEN round_even(sum(round_even(humidity * 100, 0)) / count(humidity), 0) / 100 END AS humidity_mean,
       CASE WHEN count(co2_ppm) > 0 THEN round_even(sum(round_even(co2_ppm * 100, 0)) / count(co2_ppm), 0) / 100 END AS co2_ppm_mean, count(*) AS event_count
FROM room_events GROUP BY room_id
