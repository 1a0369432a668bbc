SELECT
    customer_id,
    order_date,
    product_name,
    price::DOUBLE AS price,
    CASE WHEN join_date <= coalesce(order_date, join_date) THEN 'Y' ELSE 'N' END AS member
FROM purchases JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
