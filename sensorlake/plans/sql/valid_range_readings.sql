SELECT * FROM readings
WHERE temperature BETWEEN 15 AND 40 AND NOT isnan(temperature)
  AND humidity BETWEEN 30 AND 90 AND NOT isnan(humidity)
  AND co2_ppm BETWEEN 350 AND 3000
