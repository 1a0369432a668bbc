SELECT
    runner_id,
    count(*) AS assigned_orders,
    count(*) FILTER (pickup_time <> 'null') AS delivered_orders,
    100 * delivered_orders / assigned_orders AS success_pct,
    avg(wait_minutes) AS avg_pickup_minutes
FROM {{order_waits}}
WHERE runner_id IS NOT NULL
GROUP BY runner_id
