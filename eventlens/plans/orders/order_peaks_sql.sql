WITH minutes AS (
    SELECT region_name,
           date_trunc('minute', make_timestamp(epoch_us(order_time))) AS minute,
           count(*) AS orders
    FROM shop_orders
    WHERE order_time IS NOT NULL
    GROUP BY ALL
)
SELECT region_name,
       date_trunc('hour', minute) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(orders) AS BIGINT) AS order_count,
       count(*) AS active_minutes,
       max(orders) AS peak_orders,
       first(minute ORDER BY orders DESC, minute) AS peak_minute
FROM minutes
GROUP BY ALL
