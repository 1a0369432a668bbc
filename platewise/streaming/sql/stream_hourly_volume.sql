SELECT
    date_trunc('hour', order_time) AS hour_start,
    count(DISTINCT order_id) AS order_count,
    count(*) AS pizza_count
FROM customer_orders
WHERE order_time IS NOT NULL
GROUP BY ALL
