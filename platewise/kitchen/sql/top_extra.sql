SELECT topping_name, times_added
FROM (
    SELECT topping_id, count(*) AS times_added
    FROM customer_orders JOIN {{list_tokens}} ON list_text = extras
    WHERE topping_id IS NOT NULL
    GROUP BY topping_id
    QUALIFY count(*) = max(count(*)) OVER ()
) JOIN pizza_toppings USING (topping_id)
ORDER BY topping_id
LIMIT 1
