SELECT customer_id, sum(member_points)::DOUBLE AS points
FROM {{earned_points}}
WHERE order_date BETWEEN join_date AND DATE '2021-01-31'
GROUP BY ALL
