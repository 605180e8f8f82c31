WITH so_far AS (
    SELECT seq, region_name,
           max(price, 2) FILTER (price > 0) OVER (PARTITION BY region_name ORDER BY seq) AS ranking
    FROM shop_orders
    WHERE isfinite(price)
), steps AS (
    SELECT *, lag(ranking) OVER (PARTITION BY region_name ORDER BY seq) AS previous FROM so_far
), ranks AS (
    SELECT *, ranking[price_rank] AS new_price, previous[price_rank] AS old_price
    FROM (SELECT *, unnest([1, 2]) AS price_rank FROM steps)
)
SELECT seq, true AS is_add, region_name, price_rank, new_price AS price
FROM ranks WHERE new_price IS NOT NULL
UNION ALL
SELECT seq, false, region_name, price_rank, old_price
FROM ranks WHERE old_price IS NOT NULL
