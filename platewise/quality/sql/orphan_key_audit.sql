WITH links (child_table, parent_table, key_name) AS (
    VALUES
        ('purchases', 'menu', 'product_id'),
        ('customer_orders', 'pizza_names', 'pizza_id'),
        ('customer_orders', 'pizza_recipes', 'pizza_id'),
        ('customer_orders', 'runner_orders', 'order_id'),
        ('runner_orders', 'customer_orders', 'order_id'),
        ('runner_ratings', 'runner_orders', 'order_id'),
        ('runner_orders', 'runners', 'runner_id')
), cells (table_name, key_name, id) AS (
    SELECT 'purchases', 'product_id', product_id FROM purchases
    UNION ALL SELECT 'menu', 'product_id', product_id FROM menu
    UNION ALL SELECT 'customer_orders', 'pizza_id', pizza_id FROM customer_orders
    UNION ALL SELECT 'pizza_names', 'pizza_id', pizza_id FROM pizza_names
    UNION ALL SELECT 'pizza_recipes', 'pizza_id', pizza_id FROM pizza_recipes
    UNION ALL SELECT 'customer_orders', 'order_id', order_id FROM customer_orders
    UNION ALL SELECT 'runner_orders', 'order_id', order_id FROM runner_orders
    UNION ALL SELECT 'runner_ratings', 'order_id', order_id FROM runner_ratings
    UNION ALL SELECT 'runner_orders', 'runner_id', runner_id FROM runner_orders
    UNION ALL SELECT 'runners', 'runner_id', runner_id FROM runners
)
SELECT
    child_table,
    parent_table,
    count(child.table_name) AS child_rows,
    count(child.table_name) - count(child.id) AS null_rows,
    count(child.id) FILTER (parent.id IS NULL) AS orphan_rows,
    count(DISTINCT child.id) FILTER (parent.id IS NULL) AS orphan_keys
FROM links
LEFT JOIN cells AS child ON child.table_name = child_table AND child.key_name = links.key_name
LEFT JOIN (SELECT DISTINCT * FROM cells) AS parent
    ON parent.table_name = parent_table AND parent.key_name = links.key_name
    AND parent.id = child.id
GROUP BY child_table, parent_table
