SELECT seq, sensor_id,
       min(reading) OVER arrival AS min_reading,
       first_value(channel) OVER arrival AS channel,
       first_value(ts_ms) OVER arrival AS ts_ms
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)
