WITH so_far AS (
    SELECT seq, region_name, price,
           sum(price) OVER (PARTITION BY region_name ORDER BY seq) AS revenue
    FROM shop_orders
    WHERE isfinite(price)
), steps AS (
    SELECT *, lag(revenue) OVER arrival AS previous, row_number() OVER arrival AS row_no
    FROM so_far
    WINDOW arrival AS (PARTITION BY region_name ORDER BY seq)
)
SELECT seq, true AS is_add, region_name, revenue
FROM steps WHERE row_no = 1 OR price <> 0
UNION ALL
SELECT seq, false, region_name, previous
FROM steps WHERE row_no > 1 AND price <> 0
