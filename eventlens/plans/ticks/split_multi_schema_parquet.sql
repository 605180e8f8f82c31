SELECT CAST(id % 10 AS INTEGER) AS bucket, id, ts_ms,
       CASE WHEN bucket IN (1, 3, 5, 7, 9) THEN CAST(id % 2 AS INTEGER) END AS flag
FROM rate_events
