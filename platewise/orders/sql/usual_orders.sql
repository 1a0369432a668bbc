WITH counted AS (
    SELECT
        customer_id,
        pizza_id,
        hour(order_time) AS hour_of_day,
        count(*) OVER (PARTITION BY customer_id, pizza_id) AS same_pizza,
        count(order_time) OVER (PARTITION BY customer_id, hour(order_time)) AS same_hour
    FROM customer_orders JOIN pizza_names USING (pizza_id)
    WHERE customer_id IS NOT NULL
), usual AS (
    SELECT
        customer_id,
        first(pizza_id ORDER BY same_pizza DESC, pizza_id) AS pizza_id,
        first(hour_of_day ORDER BY same_hour DESC, hour_of_day) AS hour_of_day
    FROM counted
    GROUP BY customer_id
)
SELECT customer_id, pizza_id, pizza_name, hour_of_day FROM usual JOIN pizza_names USING (pizza_id)
