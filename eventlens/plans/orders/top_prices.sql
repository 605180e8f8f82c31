SELECT region_name,
       CAST(row_number() OVER (PARTITION BY region_name ORDER BY price DESC) AS INTEGER)
           AS price_rank,
       price
FROM shop_orders
WHERE isfinite(price) AND price > 0
QUALIFY price_rank <= 2
