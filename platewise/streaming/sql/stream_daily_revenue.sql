SELECT
    order_time::DATE AS order_date,
    count(*) AS pizza_count,
    sum(price + has_extras::INT)::BIGINT AS revenue
FROM {{sold_lines}}
WHERE order_time IS NOT NULL
GROUP BY ALL
