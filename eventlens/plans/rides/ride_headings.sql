WITH starts AS (
    SELECT * FROM taxi_rides WHERE is_start QUALIFY seq = min(seq) OVER (PARTITION BY ride_id)
), moves AS (
    SELECT CAST(start_lat AS DOUBLE) AS lat,
           CAST(end_lon AS DOUBLE) - start_lon AS dlon,
           CAST(end_lat AS DOUBLE) - start_lat AS dlat
    FROM starts
    WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
      AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
      AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
      AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
      AND (dlon <> 0 OR dlat <> 0)
), angles AS (
    SELECT 'original' AS formula, degrees(atan2(dlat, dlon * cos(lat))) AS angle FROM moves
    UNION ALL
    SELECT 'corrected', degrees(atan2(dlat, dlon * cos(radians(lat)))) FROM moves
)
SELECT formula, CAST(floor((trunc(angle) + 179) / 45) AS INTEGER) AS sector, count(*) AS rides
FROM angles
GROUP BY ALL
