SELECT customer_id, product_name, count(*) AS product_count
FROM purchases JOIN menu USING (product_id)
GROUP BY customer_id, product_name
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
