SELECT
    runner_id,
    avg(date_diff('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_ts)))
        AS avg_minutes
FROM {{assigned_lines}}
WHERE has_pickup
GROUP BY ALL
