SELECT runner_id, count(*) AS delivered_count
FROM {{assigned_lines}}
WHERE has_duration
GROUP BY ALL
