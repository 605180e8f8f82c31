WITH corrected AS (
    SELECT * FROM taxi_fares
    WHERE driver_id IS NOT NULL AND start_time IS NOT NULL AND isfinite(tip)
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY arrived_at DESC, tip DESC, driver_id, start_time
    ) = 1
), earnings AS (
    SELECT date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hour_start,
           driver_id,
           CAST(sum(round(CAST(tip AS DOUBLE) * 100)) AS BIGINT) AS tip_cents,
           count(*) AS rides
    FROM corrected
    GROUP BY ALL
)
SELECT hour_start,
       CAST(row_number() OVER best_first AS INTEGER) AS driver_rank,
       driver_id, driver_name, tip_cents, rides
FROM earnings LEFT JOIN driver_directory USING (driver_id)
WINDOW best_first AS (PARTITION BY hour_start ORDER BY tip_cents DESC, driver_id)
QUALIFY driver_rank <= 2
