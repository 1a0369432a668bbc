SELECT pizza_id, trim(token, ' ')::BIGINT AS topping_id
FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS token FROM pizza_recipes)
WHERE regexp_full_match(token, ' *[0-9]{1,18} *')
