SELECT runner_id, avg(wait_minutes) AS avg_minutes
FROM {{order_waits}}
WHERE pickup_time <> 'null'
GROUP BY ALL
