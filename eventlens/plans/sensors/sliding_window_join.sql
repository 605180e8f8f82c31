WITH windowed AS (
    SELECT *, unnest([ts_ms - 1, ts_ms]) AS window_start_ms FROM sensor_readings
)
SELECT window_start_ms, sensor_id,
       l.seq AS left_seq, l.reading AS left_reading,
       r.seq AS right_seq, r.reading AS right_reading
FROM windowed l JOIN windowed r USING (sensor_id, window_start_ms)
WHERE l.channel = 'A' AND r.channel = 'B'
