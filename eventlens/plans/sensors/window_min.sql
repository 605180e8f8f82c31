SELECT sensor_id, ts_ms - (ts_ms % 3 + 3) % 3 AS window_start_ms, min(reading) AS min_reading
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
