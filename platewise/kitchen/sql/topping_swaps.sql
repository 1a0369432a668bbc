WITH known AS (
    SELECT DISTINCT list_text, topping_id
    FROM {{list_tokens}} JOIN pizza_toppings USING (topping_id)
), left_off AS (
    SELECT topping_id AS excluded_id, extras, count(*) OVER (PARTITION BY topping_id) AS excluding
    FROM customer_orders JOIN known ON list_text = exclusions
)
SELECT excluded_id, topping_id AS added_id, count(*) AS pizza_count, count(*) / excluding AS share
FROM left_off JOIN known ON list_text = extras
GROUP BY excluded_id, added_id, excluding
