-- One row per order that has lines.
SELECT
    order_id,
    min(customer_id) AS customer_id,
    min(order_time) AS order_time,
    count(*) AS pizza_count
FROM customer_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
