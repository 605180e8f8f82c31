SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS hour_folder,
       '(' || id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ')' AS line
FROM rate_events
