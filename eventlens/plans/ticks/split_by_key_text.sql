SELECT CAST(id % 10 AS INTEGER) AS bucket,
       '(' || id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ')' AS line
FROM rate_events
