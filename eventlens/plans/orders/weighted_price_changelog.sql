WITH so_far AS (
    SELECT seq, region_name,
           CAST(sum(CAST(round(price * 100) AS HUGEINT) * quantity) OVER arrival
                // nullif(sum(quantity) OVER arrival * 100, 0) AS BIGINT) AS weighted_price
    FROM shop_orders
    WHERE isfinite(price) AND quantity IS NOT NULL
    WINDOW arrival AS (PARTITION BY region_name ORDER BY seq)
), steps AS (
    SELECT *, lag(weighted_price) OVER arrival AS previous, row_number() OVER arrival AS row_no
    FROM so_far
    WINDOW arrival AS (PARTITION BY region_name ORDER BY seq)
)
SELECT seq, true AS is_add, region_name, weighted_price
FROM steps WHERE row_no = 1 OR weighted_price IS DISTINCT FROM previous
UNION ALL
SELECT seq, false, region_name, previous
FROM steps WHERE row_no > 1 AND weighted_price IS DISTINCT FROM previous
