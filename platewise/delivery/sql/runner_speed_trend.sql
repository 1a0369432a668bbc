SELECT
    *,
    lag(km_per_hour) OVER (PARTITION BY runner_id ORDER BY week_start) AS previous_km_per_hour
FROM (
    SELECT
        runner_id,
        date_trunc('week', pickup_ts)::DATE AS week_start,
        count(*) AS deliveries,
        60 * sum(metres) / 1000 / sum(full_minutes) AS km_per_hour
    FROM {{typed_deliveries}}
    WHERE runner_id IS NOT NULL
        AND pickup_ts IS NOT NULL
        AND distance_km IS NOT NULL
        AND full_minutes > 0
    GROUP BY ALL
)
