SELECT CAST(id % 10 AS INTEGER) AS bucket, id, ts_ms
FROM rate_events
