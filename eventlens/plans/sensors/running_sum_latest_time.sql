SELECT seq, sensor_id,
       CAST(sum(reading) OVER arrival AS BIGINT) AS running_total,
       max(ts_ms) OVER arrival AS latest_ts_ms
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)
