SELECT
    order_id,
    customer_id,
    order_time,
    coalesce(pizza_count, 0) AS pizza_count,
    runner_id,
    pickup_ts,
    distance_km,
    full_minutes AS duration_min
FROM {{order_summaries}} FULL JOIN {{typed_deliveries}} USING (order_id)
