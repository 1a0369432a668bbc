SELECT
    customer_id,
    order_date,
    earned::DOUBLE AS points,
    (sum(earned) OVER (PARTITION BY customer_id ORDER BY order_date))::DOUBLE AS balance
FROM (
    SELECT customer_id, order_date, coalesce(sum(member_points), 0) AS earned
    FROM {{earned_points}}
    WHERE order_date >= join_date
    GROUP BY ALL
)
