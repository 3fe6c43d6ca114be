SELECT ingest_seq, 'SENS_' || room_id || '_DHT22' AS sensor_id, timestamp, room_id, room_name,
       building, floor, room_type, temperature, humidity, co2_ppm, light_lux, occupancy_count,
       room_capacity,
       CASE WHEN room_capacity > 0
            THEN round_even(occupancy_count::DOUBLE / room_capacity * 100 * 10, 0) / 10
            ELSE 0.0 END AS occupancy_pct,
       CASE WHEN (CASE WHEN is_storage THEN temperature > 22
                       ELSE temperature > 25 AND occupancy_count > 0.2 * room_capacity END)
            THEN 'ON' ELSE 'OFF' END AS ac_status,
       CASE WHEN temperature > 29 OR temperature < 18 OR co2_ppm > 1500 THEN 'CRITICAL'
            WHEN (CASE WHEN is_storage THEN temperature > 23 OR humidity > 50 OR co2_ppm > 600
                       ELSE temperature > 27 OR humidity > 70 OR co2_ppm > 1200 END)
            THEN 'WARNING' ELSE 'NORMAL' END AS alert_status,
       nullif(concat_ws('; ',
         CASE WHEN is_storage AND temperature > 23 THEN 'Storage temp high: ' || temperature::VARCHAR || '°C'
              WHEN NOT is_storage AND temperature > 27 THEN 'Temperature comfort: ' || temperature::VARCHAR || '°C' END,
         CASE WHEN is_storage AND humidity > 50 THEN 'Humidity risk: ' || humidity::VARCHAR || '%'
              WHEN NOT is_storage AND humidity > 70 THEN 'High humidity: ' || humidity::VARCHAR || '%' END,
         CASE WHEN is_storage AND co2_ppm > 600 THEN 'Ventilation needed: ' || co2_ppm::VARCHAR || 'ppm'
              WHEN NOT is_storage AND co2_ppm > 1200 THEN 'CO2 elevated: ' || co2_ppm::VARCHAR || 'ppm' END
       ), '') AS alert_details,
       CASE WHEN is_storage THEN
              CASE WHEN temperature BETWEEN 18 AND 22 AND humidity < 50 THEN 'Optimal Storage' ELSE 'Suboptimal' END
            WHEN temperature BETWEEN 22 AND 25 AND humidity BETWEEN 45 AND 65 THEN 'Comfortable'
            WHEN temperature BETWEEN 20 AND 27 AND humidity BETWEEN 40 AND 70 THEN 'Acceptable'
            ELSE 'Uncomfortable' END AS thermal_comfort,
       CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL AND co2_ppm IS NOT NULL THEN
       greatest(0.0, least(100.0, round_even(
         ((100 - abs(temperature - 23) * 10) + (100 - abs(humidity - 55) * 2)
          + CASE WHEN co2_ppm < 800 THEN 100.0 ELSE 100 - (co2_ppm - 800) / 10.0 END) / 3 * 10, 0) / 10)) END
         AS energy_efficiency,
       dayname(timestamp) AS day_of_week,
       CASE WHEN isodow(timestamp) >= 6 THEN 'Yes' ELSE 'No' END AS is_weekend,
       strftime(timestamp, '%Y-%m-%d') AS date,
       hour(timestamp)::BIGINT AS hour,
       strftime(timestamp, '%Y-%m-%d') AS date_str
FROM landed
