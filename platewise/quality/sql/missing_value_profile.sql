SELECT
    column_name,
    count(cell.column_name) FILTER (content IS NULL) AS null_rows,
    count(*) FILTER (content = '') AS empty_rows,
    count(*) FILTER (content = 'null') AS null_text_rows,
    count(*) FILTER (content NOT IN ('', 'null')) AS other_rows,
    count(DISTINCT content) FILTER (content NOT IN ('', 'null')) AS other_values
FROM (SELECT unnest(['exclusions', 'extras', 'pickup_time', 'distance', 'duration']) AS column_name)
LEFT JOIN (
    SELECT 'exclusions' AS column_name, exclusions AS content FROM customer_orders
    UNION ALL SELECT 'extras', extras FROM customer_orders
    UNION ALL SELECT 'pickup_time', pickup_time FROM runner_orders
    UNION ALL SELECT 'distance', distance FROM runner_orders
    UNION ALL SELECT 'duration', duration FROM runner_orders
) AS cell USING (column_name)
GROUP BY column_name
