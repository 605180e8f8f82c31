SELECT payment_type,
       date_trunc('hour', start_time AT TIME ZONE 'UTC') AS window_start,
       count(*) AS fares,
       median(CAST(total_fare AS DOUBLE)) AS median_fare
FROM taxi_fares
WHERE start_time IS NOT NULL AND isfinite(total_fare)
GROUP BY ALL
