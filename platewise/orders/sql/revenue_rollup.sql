SELECT
    CASE grouping(order_month, pizza_id) WHEN 0 THEN 'pizza' WHEN 1 THEN 'month' ELSE 'total' END
        AS grain,
    order_month,
    pizza_id,
    count(*) AS pizza_count,
    sum(price)::BIGINT AS base_revenue,
    sum(extra_count)::BIGINT AS extras_revenue,
    sum(price + extra_count)::BIGINT AS revenue
FROM (SELECT *, date_trunc('month', order_time)::DATE AS order_month FROM {{sold_lines}})
GROUP BY ROLLUP (order_month, pizza_id)
HAVING count(*) > 0
