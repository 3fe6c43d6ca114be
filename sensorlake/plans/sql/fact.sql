SELECT sensor_id, timestamp, strftime(timestamp, '%Y%m%d%H')::BIGINT AS time_key, room_key,
       CASE alert_status WHEN 'NORMAL' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'CRITICAL' THEN 3 END::BIGINT
         AS alert_key,
       temperature, humidity, co2_ppm, light_lux, occupancy_count, occupancy_pct, ac_status,
       thermal_comfort, air_quality, energy_efficiency, CAST(timestamp AS DATE) AS partition_date
FROM keyed
