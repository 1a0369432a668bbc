SELECT
    * EXCLUDE (metres)
        RENAME (two_digit_minutes AS duration_min, full_minutes AS full_duration_min),
    (
        pickup_ts IS NULL AND pickup_time NOT IN ('', 'null')
        OR distance_km IS NULL AND distance NOT IN ('', 'null')
        OR full_minutes IS NULL AND duration NOT IN ('', 'null')
    ) IS TRUE AS has_unreadable
FROM {{typed_deliveries}}
