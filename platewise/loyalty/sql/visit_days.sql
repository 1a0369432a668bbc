SELECT customer_id, count(DISTINCT order_date) + bool_or(order_date IS NULL)::INT AS total_days
FROM purchases
GROUP BY ALL
