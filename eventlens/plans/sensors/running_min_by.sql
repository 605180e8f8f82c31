WITH holders AS (
    SELECT seq, (min([reading, seq]) OVER arrival)[2] AS min_seq
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
    WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)
)
SELECT h.seq, r.sensor_id, h.min_seq, r.reading AS min_reading, r.channel, r.ts_ms
FROM holders h JOIN sensor_readings r ON r.seq = h.min_seq
