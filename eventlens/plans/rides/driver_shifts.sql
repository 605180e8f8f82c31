WITH ride_events AS (
    SELECT driver_id, ride_id,
           CASE WHEN is_start THEN start_time ELSE end_time END AT TIME ZONE 'UTC' AS event_time
    FROM taxi_rides
    WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
), gaps AS (
    SELECT *, event_time > lag(event_time) OVER in_time + INTERVAL 4 HOUR AS after_break
    FROM ride_events
    WINDOW in_time AS (PARTITION BY driver_id ORDER BY event_time)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_break) OVER (PARTITION BY driver_id ORDER BY event_time) AS breaks
    FROM gaps
)
SELECT driver_id,
       min(event_time) AS shift_start,
       max(event_time) AS shift_end,
       count(DISTINCT ride_id) AS rides
FROM numbered
GROUP BY driver_id, breaks
