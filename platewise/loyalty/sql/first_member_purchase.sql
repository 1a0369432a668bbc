SELECT DISTINCT ON (customer_id) customer_id, order_date, product_name
FROM (
    SELECT * FROM purchases JOIN members USING (customer_id)
    WHERE order_date >= join_date
    QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
) JOIN menu USING (product_id)
ORDER BY customer_id, product_id
