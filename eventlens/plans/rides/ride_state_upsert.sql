WITH latest AS (
    SELECT * FROM taxi_rides QUALIFY seq = max(seq) OVER (PARTITION BY ride_id)
), ends AS (
    SELECT * FROM taxi_rides WHERE NOT is_start QUALIFY seq = max(seq) OVER (PARTITION BY ride_id)
), fares AS (
    SELECT * FROM taxi_fares
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY arrived_at DESC, total_fare DESC NULLS LAST
    ) = 1
)
SELECT ride_id,
       CASE WHEN ends.seq IS NOT NULL THEN 'ended'
            WHEN latest.seq IS NOT NULL THEN 'started'
            ELSE 'fare_only' END AS status,
       latest.start_time AT TIME ZONE 'UTC' AS start_time,
       ends.end_time AT TIME ZONE 'UTC' AS end_time,
       latest.driver_id,
       fares.total_fare
FROM latest LEFT JOIN ends USING (ride_id) FULL JOIN fares USING (ride_id)
