-- The order lines that have a delivery record, with that record and the three tests for delivery.
SELECT
    *,
    coalesce(pickup_time <> 'null', false) AS has_pickup,
    coalesce(distance <> 'null', false) AS has_distance,
    coalesce(duration <> 'null', false) AS has_duration,
    coalesce(exclusions NOT IN ('', 'null'), false) AS has_exclusions,
    coalesce(extras NOT IN ('', 'null'), false) AS has_extras
FROM customer_orders JOIN {{typed_deliveries}} USING (order_id)
