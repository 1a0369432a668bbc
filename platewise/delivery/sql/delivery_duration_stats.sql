SELECT
    (floor(distance_km / 5) * 5)::BIGINT AS band_km,
    count(*) AS deliveries,
    min(full_minutes) AS min_minutes,
    max(full_minutes) AS max_minutes,
    max(full_minutes) - min(full_minutes) AS spread_minutes,
    list_sort(list(full_minutes))[(count(*) + 1) // 2] AS p50_minutes,
    list_sort(list(full_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM {{typed_deliveries}}
WHERE distance_km IS NOT NULL AND full_minutes IS NOT NULL
GROUP BY band_km
