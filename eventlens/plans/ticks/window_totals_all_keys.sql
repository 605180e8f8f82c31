WITH times AS (
    SELECT 'event' AS clock, epoch_ms(ts_ms) AS moment FROM rate_events WHERE ts_ms IS NOT NULL
    UNION ALL
    SELECT 'processing', arrived_at AT TIME ZONE 'UTC' FROM rate_events
)
SELECT clock, time_bucket(INTERVAL '10 seconds', moment) AS window_start, count(*) AS event_count
FROM times
GROUP BY ALL
