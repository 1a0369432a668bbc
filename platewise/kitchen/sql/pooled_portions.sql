-- The portions of each known topping on every distinct pizza, when all recipes are pooled.
WITH tokens AS {{list_tokens}},
variants AS (SELECT DISTINCT exclusions, extras FROM customer_orders),
bases AS (
    SELECT *, unnest((SELECT list(DISTINCT topping_id) FROM {{recipe_items}})) AS topping_id
    FROM variants
    WHERE exclusions IS NOT NULL
), portions AS (
    SELECT bases.*
    FROM bases ANTI JOIN tokens ON list_text = exclusions AND tokens.topping_id = bases.topping_id
    UNION ALL
    SELECT exclusions, extras, topping_id FROM variants JOIN tokens ON list_text = extras
)
SELECT (exclusions, extras) AS variant, topping_id, topping_name, count(*) AS portions
FROM portions JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
