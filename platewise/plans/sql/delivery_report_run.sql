SELECT 'ingredient_lists' AS report, count(*) AS row_count FROM {{ingredient_lists}}
UNION ALL SELECT 'order_item_labels', count(*) FROM {{order_item_labels}}
UNION ALL SELECT 'ingredient_usage', count(*) FROM {{ingredient_usage}}
UNION ALL SELECT 'standard_ingredients', count(*) FROM {{standard_ingredients}}
UNION ALL SELECT 'top_extra', count(*) FROM {{top_extra}}
UNION ALL SELECT 'top_exclusion', count(*) FROM {{top_exclusion}}
UNION ALL SELECT 'pizzas_ordered', count(*) FROM {{pizzas_ordered}}
UNION ALL SELECT 'unique_orders', count(*) FROM {{unique_orders}}
UNION ALL SELECT 'runner_deliveries', count(*) FROM {{runner_deliveries}}
UNION ALL SELECT 'delivered_by_product', count(*) FROM {{delivered_by_product}}
UNION ALL SELECT 'customer_product_mix', count(*) FROM {{customer_product_mix}}
UNION ALL SELECT 'largest_order', count(*) FROM {{largest_order}}
UNION ALL SELECT 'change_breakdown', count(*) FROM {{change_breakdown}}
UNION ALL SELECT 'both_changes', count(*) FROM {{both_changes}}
UNION ALL SELECT 'volume_by_hour', count(*) FROM {{volume_by_hour}}
UNION ALL SELECT 'volume_by_weekday', count(*) FROM {{volume_by_weekday}}
UNION ALL SELECT 'revenue', count(*) FROM {{revenue}}
UNION ALL SELECT 'revenue_with_extras', count(*) FROM {{revenue_with_extras}}
UNION ALL SELECT 'active_runners_by_week', count(*) FROM {{active_runners_by_week}}
UNION ALL SELECT 'avg_pickup_minutes', count(*) FROM {{avg_pickup_minutes}}
UNION ALL SELECT 'avg_customer_distance', count(*) FROM {{avg_customer_distance}}
UNION ALL SELECT 'duration_spread', count(*) FROM {{duration_spread}}
UNION ALL SELECT 'delivery_speed', count(*) FROM {{delivery_speed}}
UNION ALL SELECT 'runner_success_rate', count(*) FROM {{runner_success_rate}}
