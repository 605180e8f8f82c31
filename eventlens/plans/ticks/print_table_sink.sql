SELECT 'hello> +I(' || id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ')' AS line
FROM rate_events
