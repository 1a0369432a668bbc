SELECT order_id, pizza_id, kind, token_index, token, topping_id, topping_name
FROM (
    SELECT order_id, pizza_id, 'exclusion' AS kind, exclusions AS list_text FROM customer_orders
    UNION ALL
    SELECT order_id, pizza_id, 'extra', extras FROM customer_orders
)
JOIN {{list_tokens}} USING (list_text)
LEFT JOIN pizza_toppings USING (topping_id)
