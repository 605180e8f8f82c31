SELECT seq, ride_id, is_start,
       CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) AS INTEGER)
           + 250 * CAST(floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS start_cell,
       CAST(floor((74.05 - abs(CAST(end_lon AS DOUBLE))) / 0.0014) AS INTEGER)
           + 250 * CAST(floor((41 - CAST(end_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS end_cell
FROM taxi_rides
WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
  AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
  AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
