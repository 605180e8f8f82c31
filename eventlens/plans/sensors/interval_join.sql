WITH reaching AS (
    SELECT *, unnest(range(ts_ms - 2, ts_ms + 2)) AS partner_ms FROM sensor_readings
)
SELECT sensor_id,
       l.seq AS left_seq, l.reading AS left_reading,
       r.seq AS right_seq, r.reading AS right_reading,
       r.ts_ms - l.ts_ms AS offset_ms
FROM reaching l JOIN sensor_readings r USING (sensor_id)
WHERE l.channel = 'A' AND r.channel = 'B' AND r.ts_ms = l.partner_ms
