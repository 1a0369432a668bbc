SELECT customer_id, count(*) AS item_count, coalesce(sum(member_points), 0)::DOUBLE AS points
FROM {{earned_points}}
WHERE order_date >= join_date
GROUP BY ALL
