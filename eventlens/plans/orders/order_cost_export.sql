SELECT user_id, price, quantity, quantity * price AS cost
FROM shop_orders
