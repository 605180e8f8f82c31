WITH places AS (
    SELECT seq, ride_id, is_start,
           CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
           CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS any_lat,
           CASE WHEN isfinite(any_lat) THEN any_lat END AS lat,
           lon + 73.984375 AS dlon,
           lat - 40.75 AS dlat
    FROM taxi_rides
)
SELECT seq, ride_id, is_start,
       110.25 * sqrt(dlat ^ 2 + (dlon * cos(lat)) ^ 2) AS distance_km,
       110.25 * sqrt(dlat ^ 2 + (dlon * cos(radians(lat))) ^ 2) AS corrected_km
FROM places
WHERE isfinite(lon) AND distance_km <= 1
