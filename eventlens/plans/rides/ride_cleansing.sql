SELECT seq, ride_id, is_start, start_lon, start_lat, end_lon, end_lat
FROM taxi_rides
WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
  AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7
  AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
