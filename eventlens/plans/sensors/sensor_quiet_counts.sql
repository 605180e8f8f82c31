WITH timed AS (
    SELECT seq, sensor_id, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS watermark
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT seq, sensor_id, ts_ms + 1000 AS quiet_at_ms, row_number() OVER arrival AS row_count
FROM timed
WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)
QUALIFY coalesce(lead(watermark) OVER arrival >= quiet_at_ms, true)
