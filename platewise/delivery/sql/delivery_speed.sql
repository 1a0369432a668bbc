SELECT
    runner_id,
    week(pickup_ts) AS week,
    two_digit_minutes AS duration_min,
    distance_km,
    distance_km / nullif(two_digit_minutes, 0) AS km_per_min
FROM {{typed_deliveries}}
