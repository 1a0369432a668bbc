WITH id_sets AS (
    SELECT list_text, array_to_string(list_sort(list(DISTINCT topping_id)), ',') AS ids
    FROM {{list_tokens}}
    WHERE topping_id IS NOT NULL
    GROUP BY list_text
)
SELECT
    pizza_id,
    coalesce(left_off.ids, '') AS exclusion_ids,
    coalesce(added.ids, '') AS extra_ids,
    count(*) AS pizza_count
FROM customer_orders
LEFT JOIN id_sets AS left_off ON left_off.list_text = exclusions
LEFT JOIN id_sets AS added ON added.list_text = extras
WHERE pizza_id IS NOT NULL AND coalesce(left_off.ids, added.ids) IS NOT NULL
GROUP BY pizza_id, exclusion_ids, extra_ids
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
