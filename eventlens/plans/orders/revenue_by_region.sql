SELECT region_name, sum(price) AS revenue
FROM shop_orders
WHERE isfinite(price)
GROUP BY region_name
