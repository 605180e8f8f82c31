WITH judged AS (
    SELECT user_id, price, quantity,
           CASE WHEN NOT isfinite(price) THEN 'price_not_finite'
                WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity_too_large'
           END AS reason
    FROM shop_orders
)
SELECT user_id, price, quantity, CASE WHEN reason IS NULL THEN price * quantity END AS cost, reason
FROM judged
