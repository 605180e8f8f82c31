WITH windowed AS (
    SELECT seq, sensor_id, reading,
           ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS window_start_ms
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND reading IS NOT NULL AND ts_ms IS NOT NULL
), centred AS (
    SELECT *, window_start_ms + 3600000 AS window_end_ms,
           median(CAST(reading AS DOUBLE)) OVER (PARTITION BY sensor_id, window_start_ms)
               AS median_reading
    FROM windowed
)
SELECT *,
       median(abs(reading - median_reading)) OVER (PARTITION BY sensor_id, window_start_ms)
           AS median_deviation
FROM centred
QUALIFY abs(reading - median_reading) > 3 * median_deviation
