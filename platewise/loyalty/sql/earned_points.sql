-- Every purchase from the menu with its ordinary points, and with those that a member gets for it.
SELECT
    *,
    price * CASE product_name WHEN 'sushi' THEN 20 ELSE 10 END AS plain_points,
    CASE WHEN order_date - join_date <= 6 THEN price * 20 ELSE plain_points END AS member_points
FROM purchases JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
