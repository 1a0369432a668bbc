SELECT
    customer_id,
    CASE WHEN has_exclusions OR has_extras THEN 'At Least 1 Change' ELSE 'No Change' END AS request,
    count(*) AS pizza_count
FROM {{assigned_lines}}
WHERE has_duration
GROUP BY ALL
