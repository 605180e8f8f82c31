WITH states AS (
    SELECT seq, region_name,
           coalesce(sum(price + quantity) OVER earlier, price) AS x,
           CASE WHEN count(*) OVER earlier = 0 THEN quantity ELSE price + quantity END AS y
    FROM shop_orders
    WHERE isfinite(price) AND price > 1 AND quantity IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY region_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, region_name, 'x' AS axis, x AS coordinate FROM states
UNION ALL
SELECT seq, region_name, 'y', y FROM states
