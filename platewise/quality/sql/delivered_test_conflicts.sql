SELECT
    (pickup_time <> 'null') IS TRUE AS by_pickup_time,
    (distance <> 'null') IS TRUE AS by_distance,
    (duration <> 'null') IS TRUE AS by_duration,
    count(DISTINCT runner_orders.order_id) AS order_count,
    count(customer_orders.order_id) AS pizza_count
FROM runner_orders LEFT JOIN customer_orders USING (order_id)
GROUP BY ALL
