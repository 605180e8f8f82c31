WITH RECURSIVE starts AS (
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
), busy AS (
    SELECT x0 AS x, y0 AS y, x0 + 250 * y0 AS cell, count(*) AS pickups
    FROM trips
    GROUP BY x0, y0
    QUALIFY pickups * count(*) OVER () >= 2 * sum(pickups) OVER ()
), touches AS (
    SELECT a.cell, b.cell AS other
    FROM busy a JOIN busy b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
), reached(origin, cell) AS (
    SELECT cell, cell FROM touches GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touches USING (cell)
), zoned AS (
    SELECT cell, pickups, min(origin) AS zone FROM reached JOIN busy USING (cell) GROUP BY ALL
)
SELECT *, CAST(sum(pickups) OVER (PARTITION BY zone) AS BIGINT) AS zone_pickups
FROM zoned
