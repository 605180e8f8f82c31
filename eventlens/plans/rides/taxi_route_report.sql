WITH ends AS (
    SELECT ride_id, start_time, end_time,
           CAST(start_lon AS DOUBLE) AS lon1, CAST(start_lat AS DOUBLE) AS lat1,
           CAST(end_lon AS DOUBLE) AS lon2, CAST(end_lat AS DOUBLE) AS lat2
    FROM taxi_rides
    WHERE NOT is_start
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
), fares AS (
    SELECT ride_id, CAST(round(CAST(total_fare AS DOUBLE) * 100) AS BIGINT) AS cents
    FROM taxi_fares
    WHERE isfinite(total_fare)
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, total_fare DESC) = 1
)
SELECT CAST(floor((74.05 - abs(lon1)) / 0.0014) + 250 * floor((41 - lat1) / 0.00125) AS INTEGER)
           AS start_cell,
       CAST(floor((74.05 - abs(lon2)) / 0.0014) + 250 * floor((41 - lat2) / 0.00125) AS INTEGER)
           AS end_cell,
       count(*) AS trips,
       count(cents) AS paid_trips,
       median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS median_seconds,
       CAST(coalesce(sum(cents), 0) AS BIGINT) AS revenue_cents
FROM ends LEFT JOIN fares USING (ride_id)
WHERE end_time > start_time
  AND lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41.0
  AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41.0
GROUP BY start_cell, end_cell
