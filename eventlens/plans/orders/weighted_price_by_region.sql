SELECT region_name,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(round(price * 100) AS HUGEINT) * quantity) // nullif(sum(quantity) * 100, 0)
            AS BIGINT) AS weighted_price
FROM shop_orders
WHERE isfinite(price) AND quantity IS NOT NULL
GROUP BY region_name
