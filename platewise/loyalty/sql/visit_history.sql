SELECT
    customer_id,
    order_date,
    count(*) AS item_count,
    row_number() OVER so_far AS visit_number,
    order_date - min(order_date) OVER so_far AS days_since_first,
    order_date - lag(order_date) OVER so_far AS days_away
FROM purchases
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id, order_date
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
