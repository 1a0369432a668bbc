WITH takings AS (SELECT order_id, sum(price) AS taken FROM {{sold_lines}} GROUP BY order_id)
SELECT
    runner_id,
    date_trunc('month', pickup_ts)::DATE AS pickup_month,
    count(*) AS deliveries,
    count(*) FILTER (distance_km IS NULL OR distance_km < 0) AS unmeasured,
    coalesce(sum(distance_km) FILTER (distance_km >= 0), 0) AS paid_km,
    paid_km * 0.30 AS pay,
    coalesce(sum(taken), 0)::BIGINT AS revenue,
    revenue - pay AS margin
FROM {{typed_deliveries}} LEFT JOIN takings USING (order_id)
WHERE pickup_time <> 'null'
GROUP BY runner_id, pickup_month
