WITH customers AS (
    SELECT DISTINCT customer_id FROM customer_orders WHERE customer_id IS NOT NULL
), untried AS (
    SELECT customer_id, unnest((SELECT list(pizza_id) FROM pizza_names)) AS pizza_id FROM customers
    EXCEPT
    SELECT customer_id, pizza_id FROM customer_orders
)
SELECT customer_id, pizza_id, pizza_name FROM untried JOIN pizza_names USING (pizza_id)
