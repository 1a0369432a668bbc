SELECT runner_id, count(DISTINCT order_id) AS delivered_count
FROM {{assigned_lines}}
WHERE has_duration
GROUP BY ALL
