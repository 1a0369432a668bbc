SELECT
    customer_id,
    join_date,
    count(*) FILTER (order_date < join_date) AS items_before,
    coalesce(sum(price) FILTER (order_date < join_date), 0)::DOUBLE AS spent_before,
    count(*) FILTER (order_date >= join_date) AS items_since,
    coalesce(sum(price) FILTER (order_date >= join_date), 0)::DOUBLE AS spent_since
FROM members LEFT JOIN (FROM purchases JOIN menu USING (product_id)) USING (customer_id)
WHERE join_date IS NOT NULL
GROUP BY customer_id, join_date
