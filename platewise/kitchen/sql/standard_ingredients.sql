SELECT pizza_id, coalesce(string_agg(topping_name, ', ' ORDER BY topping_id), '') AS ingredients
FROM {{recipe_items}} JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
