SELECT CAST(id % 10 AS INTEGER) AS bucket,
       CASE WHEN bucket IN (1, 3, 5, 7, 9) THEN CAST(id AS VARCHAR)
            ELSE '(' || id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ')' END AS line
FROM rate_events
