WITH ride_events AS (
    SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AT TIME ZONE 'UTC' AS event_time
    FROM taxi_rides
)
SELECT seq,
       row_number() OVER (ORDER BY event_time NULLS LAST, is_start DESC, seq) AS event_no,
       ride_id, is_start, event_time
FROM ride_events
