SELECT DISTINCT ON (customer_id) customer_id, order_date, product_name
FROM purchases JOIN menu USING (product_id)
ORDER BY customer_id, order_date NULLS LAST, product_id
