-- The delivery records with their measures read from text.
SELECT
    *,
    CASE WHEN regexp_full_match(
        pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
    ) THEN try_cast(pickup_time AS TIMESTAMP) END AS pickup_ts,
    CASE WHEN regexp_full_match(replace(distance, 'km', ''), ' *-?[0-9]+([.][0-9]+)? *')
        THEN try_cast(trim(replace(distance, 'km', ''), ' ') AS DOUBLE) END AS distance_km,
    CASE WHEN distance_km IS NOT NULL
        THEN try_cast(trim(replace(distance, 'km', ''), ' ') || 'e3' AS DOUBLE) END AS metres,
    CASE WHEN regexp_matches(duration, '^[0-9]{2}')
        THEN try_cast(regexp_extract(duration, '^[0-9]{2}') AS BIGINT) END AS two_digit_minutes,
    CASE WHEN length(regexp_extract(duration, '^[0-9]+')) BETWEEN 1 AND 9
        THEN try_cast(regexp_extract(duration, '^[0-9]+') AS BIGINT) END AS full_minutes
FROM runner_orders
