SELECT day_of_week, hour_of_day, count(DISTINCT order_id) AS order_count, count(*) AS pizza_count
FROM (
    SELECT order_id, strftime(order_time, '%a') AS day_of_week, hour(order_time) AS hour_of_day
    FROM customer_orders
    WHERE order_time IS NOT NULL
)
GROUP BY CUBE (day_of_week, hour_of_day)
HAVING count(*) > 0
