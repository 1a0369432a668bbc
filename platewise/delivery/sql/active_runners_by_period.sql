SELECT
    time_bucket(INTERVAL 7 DAYS, order_time::DATE, DATE '2021-01-01') AS week,
    count(DISTINCT runner_id) AS runner_count
FROM {{assigned_lines}}
GROUP BY ALL
