SELECT sensor_id,
       row_number() OVER arrival // 3 AS window_no,
       seq AS last_seq,
       reading + lag(reading) OVER arrival + lag(reading, 2) OVER arrival AS total,
       total / 3 AS mean
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
WINDOW arrival AS (PARTITION BY sensor_id ORDER BY seq)
QUALIFY row_number() OVER arrival % 3 = 0
