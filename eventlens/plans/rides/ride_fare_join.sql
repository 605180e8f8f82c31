WITH rides AS (
    SELECT *, time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC') AS window_start
    FROM taxi_rides
), fares AS (
    SELECT *, time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC') AS window_start
    FROM taxi_fares
)
SELECT ride_id, window_start, seq AS ride_seq, is_start, rides.driver_id,
       payment_type, tip, tolls, total_fare
FROM rides JOIN fares USING (ride_id, window_start)
