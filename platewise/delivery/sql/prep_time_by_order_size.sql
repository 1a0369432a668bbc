SELECT
    pizza_count,
    count(*) AS order_count,
    avg(wait_minutes) AS avg_minutes,
    median(wait_minutes) AS median_minutes
FROM {{order_waits}}
WHERE wait_minutes IS NOT NULL
GROUP BY ALL
