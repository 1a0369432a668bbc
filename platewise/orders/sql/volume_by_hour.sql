SELECT hour(order_time) AS hour_of_day, count(*) AS volume
FROM customer_orders
GROUP BY ALL
