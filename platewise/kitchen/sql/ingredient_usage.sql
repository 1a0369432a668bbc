SELECT topping_name, sum(portions)::BIGINT AS topping_count
FROM {{assigned_lines}}
JOIN {{pooled_portions}} ON variant IS NOT DISTINCT FROM (exclusions, extras)
WHERE has_pickup
GROUP BY ALL
