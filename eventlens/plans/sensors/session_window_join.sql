WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS gap
    FROM sensor_readings
    WHERE channel IN ('A', 'B') AND ts_ms IS NOT NULL
), sessions AS (
    SELECT *,
           max(ts_ms) FILTER (gap IS NULL OR gap > 1) OVER (PARTITION BY sensor_id ORDER BY ts_ms)
               AS session_start_ms
    FROM gaps
)
SELECT session_start_ms, sensor_id,
       l.seq AS left_seq, l.reading AS left_reading,
       r.seq AS right_seq, r.reading AS right_reading
FROM sessions l JOIN sessions r USING (sensor_id, session_start_ms)
WHERE l.channel = 'A' AND r.channel = 'B'
