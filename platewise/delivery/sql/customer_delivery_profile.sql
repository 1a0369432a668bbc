SELECT
    customer_id,
    count(*) AS order_count,
    sum(pizzas)::BIGINT AS pizza_count,
    count(distance_km) AS measured_orders,
    sum(metres) / 1000 AS total_km,
    total_km / measured_orders AS avg_km
FROM (
    SELECT customer_id, order_id, count(*) AS pizzas
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
) LEFT JOIN {{typed_deliveries}} USING (order_id)
GROUP BY ALL
