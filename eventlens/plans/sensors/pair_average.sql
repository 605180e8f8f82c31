SELECT seq, sensor_id, (reading + lag(reading) OVER arrival) / 2 AS average
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)
QUALIFY row_number() OVER arrival % 2 = 0
