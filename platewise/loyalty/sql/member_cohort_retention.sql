WITH joined AS (
    SELECT
        *,
        date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM members
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_members,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM purchases JOIN joined USING (customer_id)
WHERE order_date >= join_date
GROUP BY cohort_month, months_since, cohort_size
