SELECT order_id, runner_id, order_time, pickup_ts, wait_minutes
FROM {{order_waits}}
WHERE wait_minutes > 30
