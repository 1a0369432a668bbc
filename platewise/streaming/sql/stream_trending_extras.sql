SELECT day - days_back::INT AS window_start, topping_id, count(*) AS portions
FROM (
    SELECT order_time::DATE AS day, topping_id, unnest(range(7)) AS days_back
    FROM customer_orders
    JOIN {{list_tokens}} ON list_text = extras
    JOIN pizza_toppings USING (topping_id)
    WHERE order_time IS NOT NULL
)
GROUP BY ALL
