WITH ride_events AS (
    SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AT TIME ZONE 'UTC' AS event_time
    FROM taxi_rides
), timed AS (
    SELECT seq, driver_id, event_time,
           max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS watermark
    FROM ride_events
    WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT seq, driver_id,
       event_time + INTERVAL 60 SECOND AS quiet_at,
       row_number() OVER arrival AS event_count
FROM timed
WINDOW arrival AS (PARTITION BY driver_id ORDER BY seq)
QUALIFY coalesce(lead(watermark) OVER arrival >= quiet_at, true)
