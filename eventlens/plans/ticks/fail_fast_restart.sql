SELECT id, ts_ms, CASE WHEN bool_or(id = 77) OVER () THEN 4 ELSE 0 END AS failed_runs
FROM rate_events
