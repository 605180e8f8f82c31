SELECT sensor_id,
       ts_ms - (ts_ms % 3 + 3) % 3 AS window_start_ms,
       window_start_ms + 3 AS window_end_ms,
       CAST(sum(reading) AS BIGINT) AS total
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY sensor_id, window_start_ms
