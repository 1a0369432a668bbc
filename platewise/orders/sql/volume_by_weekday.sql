SELECT strftime(order_time, '%a') AS day_of_week, count(*) AS volume
FROM customer_orders
GROUP BY ALL
