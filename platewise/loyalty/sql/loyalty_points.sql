SELECT customer_id, sum(plain_points)::DOUBLE AS points
FROM {{earned_points}}
GROUP BY ALL
