WITH marked AS (
    SELECT
        runner_id,
        pickup_ts,
        pickup_ts - INTERVAL 2 HOURS
            > lag(pickup_ts) OVER (PARTITION BY runner_id ORDER BY pickup_ts) AS after_break
    FROM {{typed_deliveries}}
    WHERE runner_id IS NOT NULL AND pickup_ts IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_break) OVER (PARTITION BY runner_id ORDER BY pickup_ts) AS shift
    FROM marked
)
SELECT runner_id, min(pickup_ts) AS shift_start, max(pickup_ts) AS last_pickup, count(*) AS pickups
FROM numbered
GROUP BY runner_id, shift
