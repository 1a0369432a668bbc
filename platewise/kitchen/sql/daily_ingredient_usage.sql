SELECT order_time::DATE AS order_date, topping_id, topping_name, sum(portions)::BIGINT AS quantity
FROM {{assigned_lines}}
JOIN {{own_recipe_portions}} ON variant IS NOT DISTINCT FROM (pizza_id, exclusions, extras)
WHERE has_pickup
GROUP BY ALL
