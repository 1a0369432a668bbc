SELECT topping_name, sum(quantity)::BIGINT AS topping_count
FROM {{daily_ingredient_usage}}
GROUP BY ALL
