SELECT strftime(order_time, '%a') AS day_of_week, count(*) AS volume
FROM {{order_summaries}}
GROUP BY ALL
