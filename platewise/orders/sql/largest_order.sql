SELECT max(pizzas) AS max_pizzas
FROM (SELECT count(*) OVER (PARTITION BY order_id) AS pizzas FROM customer_orders)
