SELECT seq, CASE WHEN reading < 0 THEN 'negative' ELSE 'main' END AS route, sensor_id, reading
FROM sensor_readings
