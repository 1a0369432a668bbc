SELECT * FROM {{all_order_item_labels}} WHERE exclusions IS NOT NULL
