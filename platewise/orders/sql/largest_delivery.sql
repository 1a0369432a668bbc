SELECT max(pizza_count) AS max_pizzas FROM {{largest_delivered_orders}}
