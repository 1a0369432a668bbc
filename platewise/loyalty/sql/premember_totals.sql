SELECT count(DISTINCT product_name) AS total_items, sum(price)::DOUBLE AS amount_spent
FROM purchases JOIN members USING (customer_id) JOIN menu USING (product_id)
WHERE order_date < join_date
GROUP BY customer_id
