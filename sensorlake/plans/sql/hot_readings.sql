SELECT * FROM readings WHERE temperature > 28 AND NOT isnan(temperature)
