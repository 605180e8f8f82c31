SELECT seq, region_name, left(region_name, 2) AS prefix
FROM shop_orders
