WITH spans AS (
    SELECT pickup_ts, pickup_ts + to_minutes(full_minutes) AS arrival
    FROM {{typed_deliveries}}
    WHERE pickup_ts IS NOT NULL AND full_minutes > 0
), swept AS (
    SELECT instant, step, sum(step) OVER (ORDER BY instant) AS under_way
    FROM (SELECT pickup_ts AS instant, 1 AS step FROM spans UNION ALL SELECT arrival, -1 FROM spans)
)
SELECT
    instant::DATE AS pickup_date,
    count(*) AS trips,
    max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM swept
WHERE step = 1
GROUP BY ALL
