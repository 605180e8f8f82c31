WITH started AS (
    SELECT ride_id, min(start_time) AT TIME ZONE 'UTC' AS start_time
    FROM taxi_rides
    WHERE is_start AND start_time IS NOT NULL
    GROUP BY ride_id
)
SELECT ride_id, start_time, start_time + INTERVAL 2 HOUR AS deadline
FROM started s
WHERE NOT EXISTS (
    SELECT 1 FROM taxi_rides e
    WHERE e.ride_id = s.ride_id AND NOT e.is_start
      AND e.end_time AT TIME ZONE 'UTC' <= s.start_time + INTERVAL 2 HOUR
)
