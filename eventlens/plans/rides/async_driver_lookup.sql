SELECT seq, ride_id, driver_id, driver_name
FROM taxi_rides LEFT JOIN driver_directory USING (driver_id)
