SELECT 'rates_out' AS out_topic,
       CAST(id AS VARCHAR) AS out_key,
       CAST(json_object('id', id, 'timestamp', ts_ms) AS VARCHAR) AS out_value
FROM rate_events
