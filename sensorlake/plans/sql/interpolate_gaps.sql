WITH p AS (
  SELECT room_id, timestamp, temperature, humidity,
         last_value(CASE WHEN temperature IS NOT NULL THEN timestamp END IGNORE NULLS) OVER wp AS t_pt,
         last_value(temperature IGNORE NULLS) OVER wp AS t_pv,
         first_value(CASE WHEN temperature IS NOT NULL THEN timestamp END IGNORE NULLS) OVER wn AS t_nt,
         first_value(temperature IGNORE NULLS) OVER wn AS t_nv,
         last_value(CASE WHEN humidity IS NOT NULL THEN timestamp END IGNORE NULLS) OVER wp AS h_pt,
         last_value(humidity IGNORE NULLS) OVER wp AS h_pv,
         first_value(CASE WHEN humidity IS NOT NULL THEN timestamp END IGNORE NULLS) OVER wn AS h_nt,
         first_value(humidity IGNORE NULLS) OVER wn AS h_nv
  FROM first_readings WHERE room_id IS NOT NULL
  WINDOW wp AS (PARTITION BY room_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wn AS (PARTITION BY room_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT room_id, timestamp,
       CASE WHEN temperature IS NOT NULL THEN temperature
            WHEN t_pt IS NOT NULL AND t_nt IS NOT NULL AND epoch_us(t_nt) - epoch_us(t_pt) <= 1800000000
            THEN t_pv + (t_nv - t_pv) * ((epoch_us(timestamp) - epoch_us(t_pt))::DOUBLE
                                         / (epoch_us(t_nt) - epoch_us(t_pt))) END AS temperature,
       CASE WHEN humidity IS NOT NULL THEN humidity
            WHEN h_pt IS NOT NULL AND h_nt IS NOT NULL AND epoch_us(h_nt) - epoch_us(h_pt) <= 1800000000
            THEN h_pv + (h_nv - h_pv) * ((epoch_us(timestamp) - epoch_us(h_pt))::DOUBLE
                                         / (epoch_us(h_nt) - epoch_us(h_pt))) END AS humidity
FROM p
UNION ALL
SELECT room_id, timestamp, temperature, humidity FROM first_readings WHERE room_id IS NULL
