SELECT customer_id, product_name
FROM (
    SELECT * FROM purchases
    WHERE customer_id IS NOT NULL
    QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
) JOIN menu USING (product_id)
