SELECT room_id, CASE WHEN count(temperature) > 0 THEN round_even(sum(round_even(temperature * 100, 0)) / count(temperature), 0) / 100 END AS temperature_mean, CASE WHEN count(humidity) > 0 THEN round_even(sum(round_even(humidity * 100, 0)) / count(humidity), 0) / 100 END AS humidity_mean,
       CASE WHEN count(co2_ppm) > 0 THEN round_even(sum(round_even(co2_ppm * 100, 0)) / count(co2_ppm), 0) / 100 END AS co2_ppm_mean, CASE WHEN count(occupancy_count) > 0 THEN round_even(sum(round_even(occupancy_count * 100, 0)) / count(occupancy_count), 0) / 100 END AS occupancy_count_mean,
       count(*) AS reading_count
FROM (SELECT room_id, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
             CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity, co2_ppm, occupancy_count
      FROM readings WHERE room_id IS NOT NULL)
GROUP BY room_id
