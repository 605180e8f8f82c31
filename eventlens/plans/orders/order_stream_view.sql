SELECT region_name AS country, user_id AS customer_id, user_name AS customer_name, price AS revenue
FROM shop_orders
