WITH current_fares AS (
    SELECT driver_id,
           CAST(round(CAST(tip AS DOUBLE) * 100) AS BIGINT) AS tip_cents,
           CAST(round(CAST(total_fare AS DOUBLE) * 100) AS BIGINT) AS fare_cents
    FROM taxi_fares
    WHERE isfinite(tip) AND isfinite(total_fare)
    QUALIFY row_number() OVER (
        PARTITION BY ride_id
        ORDER BY arrived_at DESC, total_fare DESC, tip DESC, driver_id NULLS LAST
    ) = 1
)
SELECT driver_id,
       count(*) AS rides,
       CAST(sum(tip_cents) AS BIGINT) AS tip_cents,
       CAST(sum(fare_cents) AS BIGINT) AS fare_cents,
       sum(tip_cents) / nullif(sum(fare_cents), 0) AS tip_rate
FROM current_fares
GROUP BY driver_id
