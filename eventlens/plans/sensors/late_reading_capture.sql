WITH windowed AS (
    SELECT *, ts_ms - (ts_ms % 2 + 2) % 2 AS window_start_ms
    FROM sensor_readings
    WHERE ts_ms IS NOT NULL
)
SELECT seq,
       CASE WHEN max(ts_ms) OVER earlier > window_start_ms THEN 'late' ELSE 'main' END AS route,
       sensor_id, reading, ts_ms, window_start_ms
FROM windowed
WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY route = 'late' OR reading > 0
