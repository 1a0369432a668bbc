WITH parsed AS (
    SELECT list_text, string_agg(topping_id, ',' ORDER BY token_index) AS ids
    FROM {{list_tokens}}
    GROUP BY list_text
)
SELECT
    customer_orders.*,
    coalesce(left_off.ids, '') AS exclusion_ids,
    coalesce(added.ids, '') AS extra_ids,
    left_off.list_text IS NOT NULL AS has_exclusions,
    added.list_text IS NOT NULL AS has_extras
FROM customer_orders
LEFT JOIN parsed AS left_off ON left_off.list_text = exclusions
LEFT JOIN parsed AS added ON added.list_text = extras
