-- The portions of each known topping on every distinct pizza, from its own recipe.
WITH tokens AS {{list_tokens}},
variants AS (SELECT DISTINCT pizza_id, exclusions, extras FROM customer_orders),
bases AS (SELECT DISTINCT * FROM variants JOIN {{recipe_items}} USING (pizza_id)),
portions AS (
    SELECT bases.*
    FROM bases ANTI JOIN tokens ON list_text = exclusions AND tokens.topping_id = bases.topping_id
    UNION ALL
    SELECT pizza_id, exclusions, extras, topping_id FROM variants JOIN tokens ON list_text = extras
)
SELECT (pizza_id, exclusions, extras) AS variant, topping_id, topping_name, count(*) AS portions
FROM portions JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
