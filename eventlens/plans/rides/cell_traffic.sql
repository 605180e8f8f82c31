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
), grid_columns AS (
    SELECT *, unnest(generate_series(least(x0, x1), greatest(x0, x1))) AS x FROM trips
), boxed AS (
    SELECT *, unnest(generate_series(least(y0, y1), greatest(y0, y1))) AS y FROM grid_columns
)
-- A line meets a square's interior if the square has corners strictly on both sides of it.
SELECT CAST(x + 250 * y AS INTEGER) AS cell, count(*) AS rides
FROM boxed
WHERE (x = x0 AND y = y0)
   OR 2 * abs((x - x0) * (y1 - y0) - (y - y0) * (x1 - x0)) < abs(x1 - x0) + abs(y1 - y0)
GROUP BY cell
