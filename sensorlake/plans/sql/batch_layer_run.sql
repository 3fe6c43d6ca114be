SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'dim_room', count(*) FROM dim_room
UNION ALL SELECT 'dim_time', count(DISTINCT date_trunc('hour', timestamp)) FROM silver
UNION ALL SELECT 'dim_alert', 3
UNION ALL SELECT 'fact_sensor_readings', count(*) FROM fact
UNION ALL SELECT 'summary_hourly', count(*) FROM (
  SELECT DISTINCT room_id, strftime(timestamp, '%Y%m%d%H') FROM keyed WHERE room_id IS NOT NULL)
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM bronze) - (SELECT count(*) FROM first_copies)
