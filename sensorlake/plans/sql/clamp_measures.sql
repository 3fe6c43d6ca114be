SELECT ingest_seq,
       CASE WHEN temperature IS NOT NULL THEN round_even(greatest(20.0, least(30.0, temperature)) * 100, 0) / 100 END AS temperature,
       CASE WHEN humidity IS NOT NULL THEN round_even(greatest(40.0, least(75.0, humidity)) * 100, 0) / 100 END AS humidity,
       CASE WHEN co2_ppm IS NOT NULL THEN greatest(400, least(1800, co2_ppm)) END::BIGINT AS co2_ppm,
       CASE WHEN occupancy_count IS NULL THEN NULL
            WHEN room_capacity IS NULL THEN greatest(0, occupancy_count)
            ELSE greatest(0, least(room_capacity, occupancy_count)) END::BIGINT AS occupancy_count
FROM landed
