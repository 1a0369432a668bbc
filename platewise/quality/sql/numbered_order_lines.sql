SELECT
    row_number() OVER (ORDER BY order_id, customer_id, pizza_id, order_time, exclusions, extras)
        AS row_id,
    *
FROM customer_orders
