SELECT CAST(id % 2 AS INTEGER) AS parity,
       time_bucket(INTERVAL '10 seconds', epoch_ms(ts_ms)) AS window_start,
       count(*) AS event_count
FROM rate_events
WHERE ts_ms IS NOT NULL
GROUP BY ALL
