WITH pickups AS (
    SELECT ride_id,
           time_bucket(INTERVAL '5 minutes', start_time AT TIME ZONE 'UTC')
               - to_minutes(unnest([0, 5, 10])) AS window_start,
           CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) AS INTEGER)
               + 250 * CAST(floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS cell
    FROM taxi_rides
    WHERE is_start AND start_time IS NOT NULL
      AND CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
      AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
), counts AS (
    SELECT window_start, cell, count(DISTINCT ride_id) AS rides FROM pickups GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY rides DESC, cell) AS INTEGER)
           AS cell_rank,
       cell, rides
FROM counts
QUALIFY cell_rank <= 2
