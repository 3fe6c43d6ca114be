SELECT *,
       CASE WHEN temperature > 29 OR co2_ppm > 1200 THEN 'WARNING' ELSE 'NORMAL' END AS alert_status,
       nullif(concat_ws(',', CASE WHEN temperature > 29 THEN 'HIGH_TEMP' END,
                        CASE WHEN co2_ppm > 1200 THEN 'HIGH_CO2' END), '') AS alert_details,
       CASE WHEN temperature BETWEEN 22 AND 26 AND humidity BETWEEN 40 AND 60 THEN 'Comfortable'
            WHEN temperature > 28 THEN 'Too Hot' ELSE 'Acceptable' END AS thermal_comfort,
       CASE WHEN co2_ppm < 800 THEN 'Excellent' WHEN co2_ppm < 1200 THEN 'Good'
            ELSE 'Moderate' END AS air_quality
FROM room_events
