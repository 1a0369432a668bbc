SELECT runner_id, 100 * count(*) FILTER (has_pickup) / count(*) AS success_pct
FROM {{assigned_lines}}
WHERE runner_id IS NOT NULL
GROUP BY runner_id
HAVING bool_or(has_pickup)
