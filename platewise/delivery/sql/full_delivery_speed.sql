SELECT
    runner_id,
    week(pickup_ts) AS week,
    full_minutes AS duration_min,
    distance_km,
    distance_km / nullif(full_minutes, 0) AS km_per_min
FROM {{typed_deliveries}}
