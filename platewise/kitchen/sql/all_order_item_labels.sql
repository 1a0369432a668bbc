WITH named AS (
    SELECT list_text, nullif(string_agg(topping_name, ', ' ORDER BY token_index), '') AS listed
    FROM {{list_tokens}} JOIN pizza_toppings USING (topping_id)
    GROUP BY list_text
)
SELECT
    order_id,
    customer_id,
    pizza_id,
    exclusions,
    coalesce(extras, 'null') AS extras,
    order_time,
    pizza_name
        || coalesce(' - Exclude ' || left_off.listed, '')
        || coalesce(' - Extra ' || added.listed, '') AS order_item
FROM customer_orders AS line
JOIN pizza_names USING (pizza_id)
LEFT JOIN named AS left_off ON left_off.list_text = line.exclusions
LEFT JOIN named AS added ON added.list_text = line.extras
