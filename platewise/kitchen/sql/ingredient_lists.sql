SELECT order_id, customer_id, pizza_id, order_time, ingredient_list
FROM customer_orders JOIN (
    SELECT
        variant,
        string_agg(
            coalesce(nullif(portions, 1) || 'x', '') || topping_name, ', '
            ORDER BY topping_name, topping_id
        ) AS ingredient_list
    FROM {{pooled_portions}}
    WHERE topping_name IS NOT NULL
    GROUP BY variant
) ON variant IS NOT DISTINCT FROM (exclusions, extras)
