WITH starts AS (
    SELECT * FROM taxi_rides WHERE is_start QUALIFY seq = min(seq) OVER (PARTITION BY ride_id)
), trips AS (
    SELECT CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) AS INTEGER) AS x0,
           CAST(floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS y0,
           CAST(floor((74.05 - abs(CAST(end_lon AS DOUBLE))) / 0.0014) AS INTEGER) AS x1,
           CAST(floor((41 - CAST(end_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS y1
    FROM starts
    WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
      AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
      AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
      AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
), stops AS (
    SELECT x0 AS x, y0 AS y, true AS is_pickup FROM trips
    UNION ALL
    SELECT x1, y1, false FROM trips
)
SELECT x + 250 * y AS cell,
       CAST(-74.05 + (x + 0.5) * 0.0014 AS DOUBLE) AS center_lon,
       CAST(41 - (y + 0.5) * 0.00125 AS DOUBLE) AS center_lat,
       count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs
FROM stops
GROUP BY x, y
