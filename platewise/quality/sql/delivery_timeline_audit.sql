WITH typed AS {{typed_deliveries}},
trips AS (
    SELECT *, pickup_ts + to_minutes(full_minutes) AS arrival FROM typed WHERE full_minutes > 0
)
SELECT order_id, 'early_pickup' AS issue, runner_id
FROM typed
WHERE pickup_ts < (SELECT min(order_time) FROM customer_orders WHERE order_id = typed.order_id)
UNION ALL
SELECT order_id, 'empty_trip', runner_id FROM typed WHERE distance_km <= 0 OR full_minutes = 0
UNION ALL
SELECT DISTINCT one.order_id, 'overlap', one.runner_id
FROM trips AS one JOIN trips AS other USING (runner_id)
WHERE one.order_id <> other.order_id
    AND one.pickup_ts < other.arrival AND other.pickup_ts < one.arrival
