WITH paired AS (
    SELECT ride_id, time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC')
    FROM taxi_rides
    INTERSECT
    SELECT ride_id, time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC')
    FROM taxi_fares
), first_arrivals AS (
    SELECT ride_id, min(arrived_at) AS arrived_at
    FROM (
        SELECT ride_id, arrived_at FROM taxi_rides
        UNION ALL
        SELECT ride_id, arrived_at FROM taxi_fares
    )
    GROUP BY ride_id
), outcomes AS (
    SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS hour_start,
           CASE WHEN ride_id NOT IN (SELECT ride_id FROM taxi_fares) THEN 'no_fare'
                WHEN ride_id NOT IN (SELECT ride_id FROM taxi_rides) THEN 'no_ride'
                WHEN ride_id IN (SELECT ride_id FROM paired) THEN 'joined'
                ELSE 'missed' END AS outcome
    FROM first_arrivals
)
SELECT hour_start, outcome, count(*) AS rides
FROM outcomes
GROUP BY ALL
