SELECT CAST(id % 2 AS INTEGER) AS parity,
       time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC') AS window_start,
       count(*) AS event_count
FROM rate_events
GROUP BY ALL
