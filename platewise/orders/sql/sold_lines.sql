-- The picked-up lines of named pizzas, with their price and their number of extras.
SELECT
    *,
    CASE pizza_name WHEN 'Meatlovers' THEN 12 ELSE 10 END AS price,
    (SELECT count(topping_id) FROM {{list_tokens}} WHERE list_text = extras) AS extra_count
FROM {{assigned_lines}} JOIN pizza_names USING (pizza_id)
WHERE has_pickup
