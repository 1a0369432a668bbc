SELECT order_id, runner_id, count(*) AS pizza_count
FROM {{assigned_lines}}
WHERE has_duration
GROUP BY order_id, runner_id
QUALIFY count(*) = max(count(*)) OVER ()
