SELECT id AS event, ts_ms
FROM rate_events
