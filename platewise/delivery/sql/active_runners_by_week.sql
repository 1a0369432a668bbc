SELECT week(order_time) AS week, count(DISTINCT runner_id) AS runner_count
FROM {{assigned_lines}}
GROUP BY ALL
