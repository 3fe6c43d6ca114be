SELECT ingest_seq, sensor_id, timestamp, room_id, room_name, building, floor, room_type,
       temperature, humidity, co2_ppm, light_lux, occupancy_count, room_capacity, occupancy_pct,
       ac_status, alert_status, alert_details,
       CASE WHEN temperature BETWEEN 22 AND 26 AND humidity BETWEEN 40 AND 60 THEN 'Comfortable'
            WHEN temperature > 26 THEN 'Too Hot' WHEN temperature < 22 THEN 'Too Cold'
            WHEN humidity > 60 THEN 'Too Humid' ELSE 'Too Dry' END AS thermal_comfort,
       CASE WHEN ac_status = 'OFF' THEN 100 WHEN occupancy_pct < 30 THEN 70 ELSE 100 END::BIGINT
         AS energy_efficiency,
       day_of_week, is_weekend, CAST(date AS DATE) AS date, hour, date_str,
       CASE WHEN co2_ppm > 0 AND co2_ppm <= 800 THEN 'Excellent'
            WHEN co2_ppm > 800 AND co2_ppm <= 1200 THEN 'Good'
            WHEN co2_ppm > 1200 AND co2_ppm <= 2000 THEN 'Moderate'
            WHEN co2_ppm > 2000 AND co2_ppm <= 5000 THEN 'Poor' END AS air_quality,
       95.0::DOUBLE AS data_quality_score
FROM first_copies
WHERE temperature BETWEEN 15 AND 40 AND humidity BETWEEN 30 AND 90 AND co2_ppm BETWEEN 350 AND 3000
