SELECT
    time_bucket(INTERVAL 7 DAYS, day, DATE '2021-01-01') AS week_start,
    count(signed_up) AS signups,
    count(DISTINCT active) AS active_runners
FROM (
    SELECT registration_date AS day, runner_id AS signed_up, NULL AS active FROM runners
    UNION ALL
    SELECT order_time::DATE, NULL, runner_id FROM {{assigned_lines}} WHERE runner_id IS NOT NULL
)
WHERE day IS NOT NULL
GROUP BY ALL
