SELECT count(*) AS pizza_count FROM customer_orders
