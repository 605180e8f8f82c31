SELECT unnest([1, 2, 3, 4, 5]) AS column_no,
       unnest(['country', 'customer_id', 'customer_name', 'revenue', 'event_time']) AS column_name,
       unnest(['string', 'bigint', 'string', 'double', 'timestamp']) AS data_type,
       true AS is_nullable,
       unnest([false, false, false, false, true]) AS is_event_time,
       unnest([count(region_name), count(user_id), count(user_name), count(price),
               count(order_time)]) AS filled_rows
FROM shop_orders
